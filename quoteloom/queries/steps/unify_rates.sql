SELECT d.object_key, d.feed_id, d.snapshot_date, r.* EXCLUDE (object_key)
FROM ({{clean_forex}} UNION ALL {{derive_cross_rates}} UNION ALL {{clean_crypto}}) r
JOIN raw_snapshots d ON d.object_key = r.object_key
