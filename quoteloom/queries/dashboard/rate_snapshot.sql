SELECT currency_pair, base, quote, rate::DOUBLE AS rate, prev_rate, pct_change, rate_date, source
FROM {{latest_rate_per_pair}}
UNION ALL
FROM {{snapshot_cross_rates}}
