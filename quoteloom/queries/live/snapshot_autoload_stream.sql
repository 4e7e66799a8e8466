SELECT currency_pair, rate, rate_date, r.source, object_key, count(*) OVER (PARTITION BY currency_pair) AS quotes_seen
FROM ({{clean_forex}} UNION ALL {{clean_crypto}}) r JOIN raw_snapshots USING (object_key)
QUALIFY row_number() OVER (PARTITION BY currency_pair ORDER BY rate_date DESC, snapshot_date DESC, object_key DESC) = 1
