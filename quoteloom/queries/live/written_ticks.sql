-- The rows of `accepted` that the consumer can store, with their live means.
WITH ticks AS {{rounded_ticks}}
SELECT id AS seq, coin, pair, price_usd, vwap_1min, pct_from_vwap, event_time, source
FROM {{arrival_order_means}}
WHERE length(pair) <= 20 AND coalesce(length(source), 0) <= 50 AND price_usd IS NOT NULL
    AND (mean_units IS NULL OR vwap_1min IS NOT NULL) AND (pct_units IS NULL OR pct_from_vwap IS NOT NULL)
