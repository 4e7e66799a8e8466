FROM unified_rates QUALIFY rate_date = max(rate_date) OVER () ORDER BY source NULLS LAST, currency_pair NULLS LAST, id
