WITH raw AS {{raw_ticks}}, processed AS {{processed_wall_times}}, checks AS (
    SELECT unnest(generate_series(date_trunc('hour', min(ingested_at)), max(ingested_at), INTERVAL 5 MINUTE))
            AS check_time,
        min(ingested_at) AS first_write
    FROM raw
), counted AS (
    SELECT check_time,
        (SELECT count(*) FROM raw WHERE ingested_at > check_time - INTERVAL 2 MINUTE AND ingested_at <= check_time)
            AS raw_rows_2m,
        (
            SELECT count(*) FROM processed
            WHERE processed_at > check_time - INTERVAL 5 MINUTE AND processed_at <= check_time
        ) AS enriched_rows_5m
    FROM checks
    WHERE check_time >= first_write
)
SELECT *,
    CASE WHEN raw_rows_2m = 0 THEN 'stalled' WHEN enriched_rows_5m = 0 THEN 'consumer_down' ELSE 'healthy' END AS status
FROM counted
