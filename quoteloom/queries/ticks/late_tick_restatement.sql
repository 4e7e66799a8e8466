SELECT id, live.coin, live.event_time, live.vwap_1min AS live_mean, restated.vwap_1min AS restated_mean
FROM {{rolling_vwap_stream}} live JOIN {{rolling_vwap}} restated USING (id)
WHERE live_mean IS DISTINCT FROM restated_mean
