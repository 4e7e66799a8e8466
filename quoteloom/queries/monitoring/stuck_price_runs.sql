WITH marked AS (
    SELECT *, (price_usd = lag(price_usd) OVER in_order
        AND event_time <= lag(event_time) OVER in_order + INTERVAL 2 MINUTE) IS NOT TRUE AS starts_run
    FROM {{raw_ticks}}
    WINDOW in_order AS (PARTITION BY coin ORDER BY event_time, id)
), numbered AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY coin ORDER BY event_time, id) AS run FROM marked
)
SELECT min(id) FILTER (starts_run) AS first_id, coin, price_usd, min(event_time) AS run_start,
    max(event_time) AS run_end, count(*) AS ticks
FROM numbered
GROUP BY coin, price_usd, run
HAVING run_end >= run_start + INTERVAL 60 SECOND
