SELECT event_time::DATE AS event_date, coin, count(*) AS ticks, min(id) AS first_id, max(id) AS last_id,
    sum(price_usd) AS price_sum
FROM (SELECT coin, pair, price_usd, event_time, min(id) AS id FROM {{raw_ticks}} GROUP BY ALL)
GROUP BY ALL
