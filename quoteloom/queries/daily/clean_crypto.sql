SELECT object_key, symbol || '/USD' AS currency_pair, symbol AS base, 'USD' AS quote, amount AS rate,
    rate_date, source, ingested_at
FROM {{landed_entries}}
WHERE source = 'coinbase' AND amount > 0
