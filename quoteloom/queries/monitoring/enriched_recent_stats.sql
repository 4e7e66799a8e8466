SELECT coin, count(*) AS ticks,
    (sign(sum(units)) * ((2 * abs(sum(units)) + 10000 * count(*)) // (20000 * count(*)))::BIGINT * 0.01)
        ::DECIMAL(18, 2) AS avg_price
FROM {{processed_wall_times}}
WHERE processed_at > TIMESTAMP '2025-03-12 11:55:00'
GROUP BY coin
