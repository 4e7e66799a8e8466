WITH ticks AS {{raw_ticks}}
SELECT id, coin, price_usd, event_time, vwap_1min, pct_from_vwap FROM {{arrival_order_means}}
