WITH days AS {{daily_rates}}
SELECT f.currency_pair, own.rate_date, own.rate AS stored_rate, above.rate / below.rate AS implied_rate,
    100 * (own.rate - implied_rate) / implied_rate AS drift_pct
FROM cross_formulas f
JOIN days own ON own.currency_pair = f.currency_pair
JOIN days above ON above.currency_pair = f.numerator_pair AND above.rate_date = own.rate_date
JOIN days below ON below.currency_pair = f.denominator_pair AND below.rate_date = own.rate_date
WHERE round(abs(drift_pct), 11) > 0.1
