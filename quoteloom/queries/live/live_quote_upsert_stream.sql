SELECT coin, id, pair, price_usd, event_time, count(*) OVER (PARTITION BY coin) AS ticks
FROM {{raw_ticks}}
QUALIFY row_number() OVER (PARTITION BY coin ORDER BY event_time DESC, id DESC) = 1
