SELECT id AS stored_id, * EXCLUDE (id, ingested_at, transformed_at) FROM {{repair_nan}}
UNION ALL
SELECT NULL, * EXCLUDE (ingested_at) FROM {{backfill_cross_rates}}
