SELECT CASE
    WHEN raw_rows_2m = 0 THEN 'stalled' WHEN enriched_rows_5m = 0 THEN 'consumer_down' ELSE 'healthy'
END AS status, *
FROM {{raw_recent_count}}, (
    SELECT coalesce(sum(ticks), 0)::BIGINT AS enriched_rows_5m, count(*) AS enriched_coins_5m
    FROM {{enriched_recent_stats}}
)
