SELECT coin, date_trunc('hour', event_time) AS hour_start, count(*) AS ticks, count(*) - count(lag_us) AS unknown_ticks,
    count(*) FILTER (lag_us > 10000000) AS late_ticks,
    (count(lag_us) - late_ticks) / nullif(count(lag_us), 0) AS on_time_share, max(lag_us) / 1e6 AS max_lag_s
FROM {{processed_wall_times}}
GROUP BY 1, 2
