FROM unified_rates WHERE currency_pair = 'EUR/USD' AND rate_date >= DATE '2025-02-10' ORDER BY rate_date, id
