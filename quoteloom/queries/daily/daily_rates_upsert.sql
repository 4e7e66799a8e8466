WITH newest AS (
    FROM {{unify_rates}}
    QUALIFY row_number() OVER (
        PARTITION BY currency_pair, rate_date, source ORDER BY snapshot_date DESC, object_key DESC
    ) = 1
), winners AS (
    SELECT *, if(source = 'frankfurter_derived', rate::DECIMAL(38, 12)::VARCHAR, rate::VARCHAR) AS digits
    FROM newest WHERE rate < 1e12
)
SELECT id AS stored_id, currency_pair, rate_date, source, rate, 'kept' AS action
FROM unified_rates ANTI JOIN winners USING (currency_pair, rate_date, source)
UNION ALL
SELECT NULL, currency_pair, rate_date, source, digits::DECIMAL(18, 6),
    if(count(id) > 0, 'updated', 'inserted')
FROM winners LEFT JOIN unified_rates USING (currency_pair, rate_date, source)
GROUP BY currency_pair, rate_date, source, digits
