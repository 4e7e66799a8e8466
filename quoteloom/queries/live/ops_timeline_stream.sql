SELECT date_trunc('minute', processed_at) AS minute_start, avg(lag_us) / 1e6 AS ingest_lag_s, count(*) AS writes_per_min
FROM {{processed_wall_times}}
WHERE processed_at IS NOT NULL
GROUP BY ALL
