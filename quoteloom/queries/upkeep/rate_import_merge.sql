WITH candidates AS (
    FROM {{conform_to_schema}}
    WHERE rate > 0 AND currency_pair IS NOT NULL AND rate_date IS NOT NULL AND source IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY currency_pair, rate_date, source)
)
SELECT currency_pair, rate_date, source, line_id, c.rate AS import_rate, count(id) AS stored_rows,
    CASE WHEN stored_rows = 0 THEN 'inserted' WHEN bool_or(u.rate > 0) THEN 'skipped' ELSE 'mended' END AS action,
    if(action = 'skipped', stored_rows, 1) AS rows_after
FROM candidates c LEFT JOIN unified_rates u USING (currency_pair, rate_date, source)
GROUP BY currency_pair, rate_date, source, line_id, c.rate
