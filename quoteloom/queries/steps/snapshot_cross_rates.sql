WITH latest AS {{latest_rate_per_pair}}, ratios AS (
    SELECT f.currency_pair, f.base, f.quote, above.rate / nullif(below.rate, 0) AS ratio,
        nullif(above.prev_rate / nullif(below.prev_rate, 0), 'nan'::DOUBLE) AS previous,
        if(f.denominator_pair = 'EUR/USD', below.rate_date, above.rate_date) AS rate_date
    FROM cross_formulas f
    LEFT JOIN latest above ON above.currency_pair = f.numerator_pair
    LEFT JOIN latest below ON below.currency_pair = f.denominator_pair
    QUALIFY bool_and(above.id IS NOT NULL AND below.id IS NOT NULL) OVER (PARTITION BY feed_id)
)
SELECT currency_pair, base, quote, ratio AS rate, previous AS prev_rate,
    round(try_cast(100 * (ratio - previous) / previous AS DECIMAL(38, 12)), 4)::DOUBLE AS pct_change,
    rate_date, 'derived_frankfurter' AS source
FROM ratios ANTI JOIN latest USING (currency_pair)
WHERE ratio IS NOT NULL
