FROM (
    SELECT count(*) FILTER (ingested_at >= TIMESTAMP '2025-03-12 11:55:00') AS raw_rows_5m,
        max(ingested_at) AS latest_raw_time
    FROM {{raw_ticks}}
), (
    SELECT count(*) FILTER (processed_at >= TIMESTAMP '2025-03-12 11:55:00') AS enriched_rows_5m,
        max(processed_at) AS latest_stream_time
    FROM {{processed_wall_times}}
), (
    SELECT max(rate_date) AS latest_batch_date, count(*) FILTER (rate_date = DATE '2025-03-12') AS batch_rows_today
    FROM unified_rates
)
