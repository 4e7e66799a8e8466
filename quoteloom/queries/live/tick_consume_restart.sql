SELECT coin, date_trunc('hour', event_time) AS hour_start, count(*) AS raw_rows, count(*) AS enriched_rows,
    sum(price_usd) AS price_sum, count(vwap_1min) AS mean_rows, coalesce(sum(vwap_1min), 0) AS vwap_sum
FROM {{tick_consume}}
GROUP BY ALL
