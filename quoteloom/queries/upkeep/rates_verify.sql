SELECT id, currency_pair, rate_date, prev_rate, pct_change, source,
    count(*) FILTER (isnan(prev_rate)) OVER () AS prev_nan_rows,
    count(*) FILTER (isnan(pct_change)) OVER () AS pct_nan_rows
FROM unified_rates
WHERE rate_date = (SELECT max(rate_date) FROM unified_rates)
QUALIFY currency_pair IN ('BTC/USD', 'ETH/USD', 'SOL/USD', 'GBP/USD', 'USD/JPY')
