WITH raw_snapshots AS (
    FROM {{captured_documents}}
    WHERE snapshot_date = DATE '2025-03-13'
    QUALIFY count(*) OVER (PARTITION BY feed_id) = 2
)
SELECT currency_pair, base, quote, rate, prev_rate, pct_change::DECIMAL(10, 4) AS pct_change, rate_date, source,
    ingested_at
FROM {{storable_rates}}
