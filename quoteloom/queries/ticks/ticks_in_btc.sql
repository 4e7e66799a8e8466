WITH ticks AS {{raw_ticks}}, btc AS (
    FROM ticks WHERE coin = 'BTC' AND price_usd > 0 QUALIFY id = max(id) OVER (PARTITION BY event_time)
)
SELECT t.id, t.coin, t.event_time, t.price_usd,
    if(btc.event_time >= t.event_time - INTERVAL 60 SECOND, btc.id, NULL) AS btc_id,
    if(btc_id IS NULL, NULL, btc.price_usd) AS btc_usd, t.price_usd / btc_usd AS price_btc
FROM ticks t ASOF LEFT JOIN btc ON t.event_time >= btc.event_time
WHERE t.coin <> 'BTC'
