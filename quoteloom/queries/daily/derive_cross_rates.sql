WITH legs AS {{clean_forex}}
SELECT d.object_key, f.currency_pair, f.base, f.quote, above.rate / below.rate AS rate, above.rate_date,
    'frankfurter_derived' AS source, above.ingested_at
FROM raw_snapshots d
JOIN cross_formulas f USING (feed_id)
LEFT JOIN legs above ON above.object_key = d.object_key AND above.currency_pair = f.numerator_pair
LEFT JOIN legs below ON below.object_key = d.object_key AND below.currency_pair = f.denominator_pair
QUALIFY bool_and(above.rate IS NOT NULL AND below.rate IS NOT NULL) OVER (PARTITION BY d.object_key)
