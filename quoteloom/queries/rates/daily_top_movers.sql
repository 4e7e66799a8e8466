WITH current_rows AS (
    FROM unified_rates
    WHERE currency_pair IS NOT NULL AND rate_date IS NOT NULL AND source IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY currency_pair, rate_date, source ORDER BY transformed_at DESC NULLS LAST, id DESC
    ) = 1
)
SELECT rate_date, source, if(pct_change > 0, 'up', 'down') AS direction,
    row_number() OVER (
        PARTITION BY rate_date, source, direction ORDER BY abs(pct_change) DESC, currency_pair
    ) AS position,
    currency_pair, rate, pct_change
FROM current_rows
WHERE isfinite(pct_change) AND pct_change <> 0
QUALIFY "position" <= 10
