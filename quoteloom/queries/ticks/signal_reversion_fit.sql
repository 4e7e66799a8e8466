WITH samples AS (
    SELECT coin, pct_from_vwap::DOUBLE AS x, lead(price_usd) OVER in_order AS next_price,
        100 * ((next_price - price_usd) / price_usd) AS y
    FROM {{rolling_vwap}}
    WINDOW in_order AS (PARTITION BY coin ORDER BY event_time, id)
    QUALIFY price_usd > 0 AND next_price > 0 AND x IS NOT NULL
        AND epoch_us(lead(event_time) OVER in_order) - epoch_us(event_time) BETWEEN 1 AND 60000000
)
SELECT coin, count(*) AS samples, round(regr_slope(y, x), 6) AS slope, round(regr_intercept(y, x), 6) AS intercept,
    if(count(DISTINCT y) > 1, round(regr_r2(y, x), 6), NULL) AS r_squared
FROM samples
GROUP BY coin
HAVING count(*) >= 10 AND count(DISTINCT x) > 1
