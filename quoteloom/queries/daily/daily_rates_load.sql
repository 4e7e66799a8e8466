SELECT id AS stored_id, currency_pair, base, quote, rate, prev_rate, pct_change, rate_date, source, ingested_at
FROM unified_rates
WHERE rate_date IS DISTINCT FROM DATE '2025-03-12'
UNION ALL
SELECT NULL, currency_pair, base, quote, rate, prev_rate::DOUBLE, pct_change, rate_date, source, ingested_at
FROM {{storable_rates}}
WHERE snapshot_date = DATE '2025-03-12'
