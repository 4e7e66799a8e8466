WITH ticks AS {{raw_ticks}}
SELECT id, coin, pair, price_usd, event_time, source, ingested_at, vwap_1min, pct_from_vwap FROM {{arrival_order_means}}
