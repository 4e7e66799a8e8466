SELECT r.id AS raw_id, p.id AS processed_id, r.coin, (epoch_us(processed_at) - epoch_us(ingested_at)) / 1e6 AS delay_s
FROM raw_crypto_stream r
LEFT JOIN processed_ticks p
    ON p.coin = r.coin AND p.pair = r.pair AND p.price_usd = r.price_usd AND p.event_time = r.event_time
    AND processed_at BETWEEN ingested_at AND ingested_at + INTERVAL 5 MINUTE
WHERE ingested_at IS NOT NULL
