SELECT source, rate_date, count(*) AS stored_rows, count(*) FILTER (isfinite(pct_change)) AS usable_rows,
    coalesce(avg(abs(pct_change)) FILTER (isfinite(pct_change)), 0) AS mean_abs_change
FROM unified_rates
WHERE source IS NOT NULL AND rate_date IS NOT NULL
GROUP BY ALL
