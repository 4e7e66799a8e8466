WITH calendar AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM raw_snapshots
), due AS (
    SELECT source, feed_id, snapshot_date, count(*) AS expected FROM feed_symbols, calendar GROUP BY ALL
), found AS (
    SELECT e.object_key, count(s.symbol) AS delivered, count(*) - count(s.symbol) AS unexpected
    FROM {{landed_entries}} e LEFT JOIN feed_symbols s USING (source, feed_id, symbol)
    WHERE amount > 0
    GROUP BY ALL
)
SELECT source, feed_id, snapshot_date, expected, coalesce(found.delivered, 0) AS delivered,
    coalesce(found.unexpected, 0) AS unexpected,
    CASE
        WHEN object_key IS NULL THEN 'missing'
        WHEN coalesce(found.delivered, 0) = 0 THEN 'unusable'
        WHEN found.delivered < expected THEN 'partial'
        ELSE 'complete'
    END AS status
FROM due LEFT JOIN raw_snapshots USING (source, feed_id, snapshot_date) LEFT JOIN found USING (object_key)
