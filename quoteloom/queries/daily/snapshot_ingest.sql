WITH raw_snapshots AS {{captured_documents}}
SELECT source, feed_id, snapshot_date, symbol, amount, ingested_at FROM {{landed_entries}}
