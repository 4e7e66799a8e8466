WITH coins AS {{stream_snapshot}}, pairs AS {{rate_snapshot}}
SELECT (SELECT count(*) FROM coins) AS live_assets, (SELECT count(*) FROM pairs) AS batch_pairs,
    (SELECT coalesce(avg(abs(pct_from_vwap)), 0) FROM coins) AS avg_stream_gap,
    (SELECT coalesce(avg(abs(pct_change)), 0) FROM pairs WHERE isfinite(pct_change)) AS avg_batch_change,
    (SELECT max(event_time) FROM coins) AS latest_stream_time,
    (SELECT rate_date FROM pairs ORDER BY source NULLS LAST, currency_pair LIMIT 1) AS latest_batch_date
