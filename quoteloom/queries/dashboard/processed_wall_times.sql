-- The processed ticks with UTC wall times, prices in whole millionths, and their lag in microseconds.
SELECT * REPLACE (event_time AT TIME ZONE 'UTC' AS event_time, processed_at AT TIME ZONE 'UTC' AS processed_at),
    (price_usd::DECIMAL(38, 6) * 1000000)::HUGEINT AS units,
    if(processed_at < event_time, 0, epoch_us(processed_at) - epoch_us(event_time)) AS lag_us
FROM processed_ticks
