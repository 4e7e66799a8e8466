-- Every entry of a landed document's rates object, with its amount if that is a finite number.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM raw_snapshots
), entries AS (
    SELECT object_key, source, feed_id, snapshot_date, entry.key AS symbol,
        CASE WHEN source = 'coinbase' THEN entry.value ->> '$.amount' ELSE entry.value ->> '$' END AS text,
        CASE
            WHEN source = 'coinbase' OR NOT json_exists(doc, '$.date') THEN snapshot_date
            WHEN regexp_full_match(doc ->> '$.date', '\d{4}-\d\d-\d\d') THEN try_cast(doc ->> '$.date' AS DATE)
        END AS rate_date,
        try_cast(doc ->> '$._ingested_at' AS TIMESTAMP) AS ingested_at
    FROM documents, json_each(doc, '$.rates') AS entry
    WHERE json_type(doc, '$.rates') = 'OBJECT'
)
SELECT * EXCLUDE (text), CASE WHEN isfinite(try_cast(text AS DOUBLE)) THEN text::DOUBLE END AS amount
FROM entries
