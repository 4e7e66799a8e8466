FROM raw_snapshots WHERE source IN ('frankfurter', 'coinbase')
