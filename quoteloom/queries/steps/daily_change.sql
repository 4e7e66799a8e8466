-- Every landed rate against the stored rows dated the day before its run.
SELECT i.*, CASE WHEN h.rate > 0 THEN h.rate END AS prev_rate,
    CASE WHEN h.rate > 0 THEN round((100 * (i.rate - h.rate) / h.rate)::DECIMAL(38, 12), 4)::DOUBLE END AS pct_change
FROM {{unify_rates}} i
LEFT JOIN unified_rates h ON h.currency_pair = i.currency_pair AND h.rate_date = i.snapshot_date - 1
