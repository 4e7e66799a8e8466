SELECT * REPLACE (row_number() OVER (ORDER BY event_time DESC, id DESC) AS position)
FROM {{recent_events_per_coin}} tapes
WHERE tapes.position = 1
