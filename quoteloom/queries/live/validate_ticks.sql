WITH parsed AS (
    SELECT seq, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM tick_messages
), decoded AS (
    SELECT seq, doc, doc ->> '$.coin' AS coin, doc ->> '$.pair' AS pair,
        try_cast(doc ->> '$.price_usd' AS DOUBLE) AS price_usd,
        event_time,
        CASE coalesce(json_type(doc, '$.source'), 'absent')
            WHEN 'absent' THEN 'coinbase_stream' WHEN 'VARCHAR' THEN doc ->> '$.source'
        END AS source
    FROM parsed LEFT JOIN {{parse_event_time}} USING (seq)
), judged AS (
    SELECT * EXCLUDE (doc), CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN NOT list_has_all(json_keys(doc), ['coin', 'price_usd', 'pair', 'timestamp'])
            OR json_type(doc, '$.pair') <> 'VARCHAR' THEN 'missing_fields'
        WHEN json_type(doc, '$.price_usd') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT') OR NOT isfinite(price_usd)
            THEN 'bad_price'
        WHEN price_usd <= 0 THEN 'non_positive_price'
        WHEN json_type(doc, '$.coin') <> 'VARCHAR' OR coin NOT IN (FROM listed_coins) THEN 'unknown_coin'
        WHEN event_time IS NULL THEN 'bad_timestamp'
    END AS reject_reason
    FROM decoded
)
SELECT judged.seq, judged.reject_reason, accepted.* EXCLUDE (seq, reject_reason)
FROM judged LEFT JOIN judged accepted ON accepted.seq = judged.seq AND accepted.reject_reason IS NULL
