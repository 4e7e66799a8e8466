WITH documents AS (
    SELECT seq, payload, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM tick_messages
), mended AS (
    SELECT seq, CASE
        WHEN json_type(doc, '$.coin') = 'VARCHAR' AND NOT json_exists(doc, '$.pair')
            THEN '{"pair":' || to_json((doc ->> '$.coin') || '/USD') || ',' || substr(payload, strpos(payload, '{') + 1)
        ELSE payload
    END AS payload
    FROM documents
), earlier AS {{tick_consume}}, later AS (
    WITH tick_messages AS (FROM mended) FROM {{tick_consume}}
)
SELECT seq,
    CASE WHEN earlier.coin IS NULL THEN 'inserted' WHEN later.coin IS NULL THEN 'removed' ELSE 'restated' END AS action,
    coalesce(later.coin, earlier.coin) AS coin, coalesce(later.pair, earlier.pair) AS pair,
    coalesce(later.price_usd, earlier.price_usd) AS price_usd,
    coalesce(later.event_time, earlier.event_time) AS event_time, coalesce(later.source, earlier.source) AS source,
    earlier.vwap_1min AS old_vwap, later.vwap_1min, later.pct_from_vwap
FROM earlier FULL JOIN later USING (seq)
WHERE earlier.coin IS NULL OR later.coin IS NULL OR earlier.vwap_1min IS DISTINCT FROM later.vwap_1min
