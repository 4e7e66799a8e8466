SELECT object_key, 'EUR/' || symbol AS currency_pair, 'EUR' AS base, symbol AS quote, amount AS rate,
    rate_date, source, ingested_at
FROM {{landed_entries}}
WHERE source = 'frankfurter' AND amount > 0 AND rate_date IS NOT NULL
