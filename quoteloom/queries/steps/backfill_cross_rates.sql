WITH cleaned AS (
    SELECT *, abs(rate::DECIMAL(38, 6) * 1000000)::HUGEINT AS size FROM {{repair_nan}}
), pairings AS (
    SELECT f.currency_pair, f.base, f.quote, above.rate_date, above.rate / below.rate AS ratio,
        sign(ratio) * ((2000000 * above.size + below.size) // (2 * below.size)) AS units,
        above.prev_rate / nullif(below.prev_rate, 0) AS previous,
        if(f.denominator_pair = 'EUR/USD', below.ingested_at, above.ingested_at) AS ingested_at
    FROM cross_formulas f
    JOIN cleaned above ON above.currency_pair = f.numerator_pair
    JOIN cleaned below ON below.currency_pair = f.denominator_pair AND below.rate_date = above.rate_date
    WHERE below.rate <> 0
)
SELECT currency_pair, base, quote,
    try_cast(units::DECIMAL(31, 0) * 0.000001 AS DECIMAL(18, 6)) AS rate,
    try_cast(try_cast(previous AS DECIMAL(38, 12)) AS DECIMAL(18, 6))::DOUBLE AS prev_rate,
    try_cast(try_cast(100 * (ratio - previous) / previous AS DECIMAL(38, 12)) AS DECIMAL(10, 4))::DOUBLE AS pct_change,
    rate_date, 'derived_frankfurter' AS source, ingested_at
FROM pairings ANTI JOIN cleaned USING (currency_pair, rate_date)
