FROM {{pct_from_vwap}} WHERE coin = 'BTC' AND event_time >= TIMESTAMP '2025-03-12 09:00:00' ORDER BY event_time, id
