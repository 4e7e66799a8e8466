SELECT id, row_number() OVER (ORDER BY rate_date DESC NULLS FIRST, currency_pair, id) AS position,
    currency_pair, rate_date, prev_rate, pct_change, source
FROM unified_rates
WHERE currency_pair IN ('BTC/USD', 'ETH/USD', 'SOL/USD', 'GBP/USD', 'USD/JPY')
