SELECT currency_pair, date_trunc('month', rate_date)::DATE AS month_start, count(*) AS rate_days,
    first(rate ORDER BY rate_date) AS open_rate, last(rate ORDER BY rate_date) AS close_rate, min(rate) AS low_rate,
    max(rate) AS high_rate, avg(rate) AS mean_rate, 100 * ((close_rate - open_rate) / open_rate) AS change_pct
FROM {{daily_rates}}
GROUP BY 1, 2
