WITH accepted AS (FROM {{validate_ticks}} WHERE reject_reason IS NULL)
SELECT coin, date_trunc('minute', event_time) AS minute_start, first(price_usd ORDER BY event_time, seq) AS open_price,
    max(price_usd) AS high_price, min(price_usd) AS low_price, last(price_usd ORDER BY event_time, seq) AS close_price,
    count(*) AS ticks
FROM {{rounded_ticks}}
WHERE price_usd IS NOT NULL
GROUP BY ALL
