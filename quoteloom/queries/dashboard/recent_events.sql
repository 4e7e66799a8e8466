SELECT *, row_number() OVER (ORDER BY event_time DESC, id DESC) AS position
FROM {{pct_from_vwap}}
QUALIFY "position" <= 30
