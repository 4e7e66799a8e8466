-- The rows of daily_change that fit the rates table, rounded for it.
SELECT * REPLACE (
    try_cast(if(source = 'frankfurter_derived', rate::DECIMAL(38, 12)::VARCHAR, rate::VARCHAR) AS DECIMAL(18, 6))
        AS rate
)
FROM {{daily_change}}
WHERE rate < 1e12 AND coalesce(abs(pct_change) < 1e6, true)
