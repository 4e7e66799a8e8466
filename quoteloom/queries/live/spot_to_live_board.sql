WITH accepted AS (
    SELECT row_number() OVER (ORDER BY event_time, response_id) AS id, *
    FROM {{tick_publish}} SEMI JOIN listed_coins USING (coin)
    WHERE pair IS NOT NULL AND price_usd > 0
), last_written AS (
    FROM {{written_ticks}} QUALIFY seq = max(seq) OVER (PARTITION BY coin)
)
SELECT coin, ticks, price_usd, vwap_1min, pct_from_vwap, event_time
FROM (SELECT coin, count(*) AS ticks FROM accepted GROUP BY coin) LEFT JOIN last_written USING (coin)
