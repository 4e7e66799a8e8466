SELECT id, currency_pair, rate_date, pct_change,
    CASE WHEN isfinite(prev_rate) AND prev_rate > 0 THEN 100 * (rate - prev_rate) / prev_rate END AS expected_pct,
    CASE
        WHEN isfinite(pct_change) IS NOT TRUE THEN if(expected_pct IS NULL, NULL, 'missing')
        WHEN expected_pct IS NULL THEN 'unfounded'
        WHEN round(abs(pct_change - expected_pct), 11) > 0.01 THEN 'wrong'
    END AS finding
FROM unified_rates
WHERE finding IS NOT NULL
