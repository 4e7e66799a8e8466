-- The documents that the captured responses amount to, in the shape of raw_snapshots.
WITH responses AS (
    SELECT *, fetched_at AT TIME ZONE 'UTC' AS fetched, fetched::DATE AS snapshot_date,
        CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM (FROM forex_responses UNION ALL BY NAME FROM spot_responses)
    WHERE http_status < 400
), latest AS (
    FROM responses
    WHERE json_type(doc, if(poller IS NULL, '$.rates', '$.data')) = 'OBJECT' AND coalesce(poller, 'daily') = 'daily'
    QUALIFY row_number() OVER (PARTITION BY feed_id, snapshot_date, coin ORDER BY fetched DESC, response_id DESC) = 1
), bodies AS (
    SELECT 'frankfurter' AS source, feed_id, snapshot_date,
        json_merge_patch(doc, json_object('_ingested_at', fetched)) AS body
    FROM latest
    WHERE poller IS NULL
    UNION ALL
    SELECT 'coinbase', s.feed_id, snapshot_date,
        json_object('rates', json_group_object(coin, doc -> '$.data'), '_ingested_at', max(fetched))
    FROM (SELECT *, count(*) OVER (PARTITION BY feed_id) AS due FROM feed_symbols WHERE source = 'coinbase') s
    JOIN latest ON latest.feed_id = s.feed_id AND coin = symbol
    GROUP BY s.feed_id, snapshot_date
    HAVING count(*) = max(due)
)
SELECT concat_ws('/', source, feed_id, snapshot_date) || '.json' AS object_key, * REPLACE (body::VARCHAR AS body)
FROM bodies
