SELECT DISTINCT response_id, coin,
    try_cast(CASE WHEN json_valid(body) THEN body ->> '$.data.amount' END AS DOUBLE) AS price_usd,
    if(poller = 'stream', coin || '/USD', NULL) AS pair, fetched_at AT TIME ZONE 'UTC' AS event_time,
    if(poller = 'stream', 'coinbase_stream', NULL) AS source
FROM spot_responses
WHERE poller IN ('stream', 'legacy') AND http_status < 400 AND isfinite(price_usd)
