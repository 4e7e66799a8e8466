SELECT max(rate_date) AS latest_rate_date,
    count(*) FILTER (isnan(prev_rate)) AS prev_nan,
    count(*) FILTER (isnan(pct_change)) AS pct_nan,
    count(*) FILTER (is_latest AND isnan(prev_rate)) AS latest_prev_nan,
    count(*) FILTER (is_latest AND isnan(pct_change)) AS latest_pct_nan,
    count(*) FILTER (is_latest AND isnan(prev_rate) AND isnan(pct_change)) AS latest_both_nan
FROM (SELECT *, rate_date = max(rate_date) OVER () AS is_latest FROM unified_rates)
