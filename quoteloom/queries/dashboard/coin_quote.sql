SELECT coin, format('${:,.2f}', round_even(price_usd * 100, 0) / 100) AS last_price,
    coalesce(format('${:,.2f}', round_even(vwap_1min * 100, 0) / 100), 'n/a') AS mean_text,
    coalesce(if(pct_from_vwap < 0, '-', '') || format('{:.2f}%', round_even(abs(pct_from_vwap) * 100, 0) / 100), 'n/a')
        AS signal_text,
    strftime(event_time, '%H:%M:%S') AS last_event
FROM {{stream_snapshot}}
