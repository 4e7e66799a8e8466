SELECT coalesce(avg(abs(pct_change)), 0) AS mean_abs_change FROM unified_rates WHERE isfinite(pct_change)
