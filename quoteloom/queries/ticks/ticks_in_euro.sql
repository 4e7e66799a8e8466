SELECT t.id, coin, event_time, price_usd, rate_date, rate AS eur_usd, price_usd / rate AS price_eur
FROM {{raw_ticks}} t
LEFT JOIN (FROM unified_rates WHERE currency_pair = 'EUR/USD' AND rate > 0 AND rate_date IS NOT NULL) r
    ON transformed_at <= event_time
QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY rate_date DESC, transformed_at DESC, r.id DESC) = 1
