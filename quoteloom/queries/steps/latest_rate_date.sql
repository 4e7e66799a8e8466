SELECT max(rate_date) AS latest_rate_date FROM unified_rates
