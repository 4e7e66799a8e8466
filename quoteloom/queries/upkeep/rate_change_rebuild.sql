WITH earlier AS (
    SELECT currency_pair, rate_date + 1 AS rate_date, rate AS earlier_rate
    FROM unified_rates
    WHERE rate > 0
    QUALIFY row_number() OVER (
        PARTITION BY currency_pair, unified_rates.rate_date ORDER BY transformed_at DESC NULLS LAST, id DESC
    ) = 1
), paired AS (
    SELECT *, (earlier_rate::DECIMAL(38, 6) * 1000000)::HUGEINT AS units,
        (rate::DECIMAL(38, 6) * 1000000)::HUGEINT - units AS apart,
        sign(apart) * ((2000000 * abs(apart) + units) // (2 * units)) AS change_units
    FROM unified_rates LEFT JOIN earlier USING (currency_pair, rate_date)
)
SELECT id, currency_pair, rate_date, source, rate, earlier_rate::DOUBLE AS prev_rate,
    if(abs(change_units) < 10000000000, change_units / 10000, NULL) AS pct_change
FROM paired
