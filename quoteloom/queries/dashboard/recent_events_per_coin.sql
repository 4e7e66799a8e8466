SELECT *, row_number() OVER (PARTITION BY coin ORDER BY event_time DESC, id DESC) AS position
FROM {{pct_from_vwap}}
QUALIFY "position" <= 40
