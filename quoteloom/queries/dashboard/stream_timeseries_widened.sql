SELECT *, if(max(event_time) OVER (PARTITION BY coin) >= TIMESTAMP '2025-03-12 11:30:00', 30, 60) AS lookback_minutes
FROM {{pct_from_vwap}}
QUALIFY event_time >= TIMESTAMP '2025-03-12 12:00:00' - to_minutes(lookback_minutes)
