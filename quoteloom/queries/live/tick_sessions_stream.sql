WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY coin ORDER BY event_time) + INTERVAL 2 MINUTE AS is_apart
    FROM {{raw_ticks}}
), numbered AS (
    SELECT *, count(*) FILTER (is_apart) OVER (PARTITION BY coin ORDER BY event_time) AS stretch FROM marked
)
SELECT coin, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS ticks
FROM numbered
GROUP BY coin, stretch
