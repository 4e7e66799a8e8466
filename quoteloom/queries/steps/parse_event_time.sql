WITH texts AS (
    SELECT seq, CASE WHEN json_valid(payload) THEN payload ->> '$.timestamp' END AS text FROM tick_messages
)
SELECT seq, text AS timestamp, CASE
    WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN try_cast(text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')
        THEN try_cast(text AS TIMESTAMP)
END AS event_time
FROM texts
WHERE event_time IS NOT NULL
