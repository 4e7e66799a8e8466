WITH kept AS (
    SELECT currency_pair, row_number() OVER (PARTITION BY currency_pair ORDER BY rate_date, id) AS position,
        rate::DOUBLE AS rate, prev_rate, pct_change, rate_date, source, false AS is_derived
    FROM unified_rates
    WHERE currency_pair IS NOT NULL AND rate_date >= DATE '2025-02-10'
)
FROM kept
UNION ALL
SELECT * EXCLUDE (base, quote), true FROM {{derived_rate_series}} ANTI JOIN kept USING (currency_pair)
