WITH closes AS (
    SELECT coin, date_trunc('minute', event_time) AS minute_start, last(units ORDER BY event_time, id) AS units
    FROM {{raw_ticks}}
    WHERE price_usd > 0
    GROUP BY ALL
), moves AS (
    SELECT later.coin, later.minute_start, ln(later.units / earlier.units) AS log_return
    FROM closes later
    JOIN closes earlier ON earlier.coin = later.coin AND earlier.minute_start = later.minute_start - INTERVAL 1 MINUTE
)
SELECT a.coin AS coin_a, b.coin AS coin_b, count(*) AS shared_minutes,
    CASE WHEN count(DISTINCT a.log_return) > 1 AND count(DISTINCT b.log_return) > 1
        THEN round(corr(a.log_return, b.log_return), 6) END AS correlation
FROM moves a JOIN moves b ON a.minute_start = b.minute_start AND a.coin < b.coin
GROUP BY 1, 2
HAVING count(*) >= 3
