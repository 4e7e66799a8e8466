WITH holds AS (
    SELECT *, least(lead(event_time) OVER (PARTITION BY coin ORDER BY event_time, id),
        event_time + INTERVAL 60 SECOND) AS hold_end
    FROM {{raw_ticks}}
    WHERE price_usd > 0
), pieces AS (
    SELECT coin, units, date_trunc('hour', event_time) + to_hours(step) AS hour_start,
        epoch_us(least(hold_end, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(event_time, hour_start)) AS held
    FROM holds, range(2) steps (step)
)
SELECT coin, hour_start, sum(held) / 1e6 AS covered_s, sum(units * held) / sum(held) / 1e6 AS twap
FROM pieces
WHERE held > 0
GROUP BY ALL
