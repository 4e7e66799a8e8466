-- Each daily rate with its log return over the pair's previous one.
SELECT *, ln(rate / lag(rate) OVER (PARTITION BY currency_pair ORDER BY rate_date)) AS log_return FROM {{daily_rates}}
