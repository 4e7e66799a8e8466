SELECT currency_pair, rate_date, rate, avg(rate) OVER lookback AS mean_rate,
    count(log_return) OVER lookback AS return_count, stddev_samp(log_return) OVER lookback AS volatility
FROM {{daily_returns}}
WINDOW lookback AS (PARTITION BY currency_pair ORDER BY rate_date RANGE INTERVAL 30 DAY PRECEDING)
