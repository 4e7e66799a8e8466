SELECT * REPLACE (
    if(isnan(prev_rate), NULL, prev_rate) AS prev_rate, if(isnan(pct_change), NULL, pct_change) AS pct_change
)
FROM unified_rates
