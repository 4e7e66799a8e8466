SELECT coin, date_trunc('minute', processed_at) - to_minutes(step) AS window_start, count(*) AS ticks,
    (sign(sum(units)) * ((2 * abs(sum(units)) + 10000 * count(*)) // (20000 * count(*)))::BIGINT * 0.01)
        ::DECIMAL(18, 2) AS avg_price
FROM {{processed_wall_times}}, range(5) steps (step)
WHERE processed_at IS NOT NULL
GROUP BY ALL
