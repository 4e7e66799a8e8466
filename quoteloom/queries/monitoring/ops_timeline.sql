FROM {{ops_timeline_stream}} WHERE minute_start >= TIMESTAMP '2025-03-12 10:00:00' ORDER BY minute_start
