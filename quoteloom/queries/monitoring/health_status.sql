SELECT *, if(raw_rows_5m > 0, 'Healthy', 'No data') AS broker_status,
    if(enriched_rows_5m > 0, 'Running', 'Waiting') AS consumer_status,
    if(batch_rows_today > 0, 'success', 'pending') AS batch_status,
    ((greatest(epoch_us(TIMESTAMP '2025-03-12 12:00:00') - epoch_us(latest_stream_time), 0) + 50000) // 100000) / 10
        AS last_tick_delay_s,
    greatest(raw_rows_5m - enriched_rows_5m, 0) AS consumer_lag, 0::BIGINT AS failed_writes,
    10::BIGINT AS freshness_sla_s, if(enriched_rows_5m > 0, 99.9, 0)::DOUBLE AS uptime_pct
FROM {{health_counts}}
