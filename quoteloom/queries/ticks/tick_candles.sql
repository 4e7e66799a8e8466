SELECT grain, coin, date_trunc(grain, event_time) AS period_start,
    first(price_usd ORDER BY event_time, id) AS open_price, max(price_usd) AS high_price, min(price_usd) AS low_price,
    last(price_usd ORDER BY event_time, id) AS close_price,
    (((2 * sum(units) + count(*)) // (2 * count(*)))::BIGINT * 0.000001)::DECIMAL(18, 6) AS mean_price,
    count(*) AS ticks
FROM {{raw_ticks}}, (VALUES ('minute'), ('hour'), ('day')) grains (grain)
WHERE price_usd > 0
GROUP BY ALL
