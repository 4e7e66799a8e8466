SELECT count(*) AS raw_rows_2m FROM {{raw_ticks}} WHERE ingested_at > TIMESTAMP '2025-03-12 11:58:00'
