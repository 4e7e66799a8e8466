-- The raw ticks with UTC wall times, and with prices in whole millionths too.
SELECT * REPLACE (event_time AT TIME ZONE 'UTC' AS event_time, ingested_at AT TIME ZONE 'UTC' AS ingested_at),
    (price_usd::DECIMAL(38, 6) * 1000000)::HUGEINT AS units
FROM raw_crypto_stream
