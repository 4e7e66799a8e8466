-- The processed ticks with their mean and deviation.
WITH ticks AS {{processed_wall_times}}
SELECT id, coin, pair, price_usd, vwap_1min, pct_from_vwap, event_time, processed_at FROM {{event_time_means}}
