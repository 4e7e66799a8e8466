SELECT r.id, currency_pair, rate, count(*) AS ticks, min(price_usd) AS tick_low, max(price_usd) AS tick_high,
    (((2 * sum(units) + count(*)) // (2 * count(*)))::BIGINT * 0.000001)::DECIMAL(18, 6) AS tick_mean,
    rate BETWEEN tick_low AND tick_high AS in_range
FROM unified_rates r
JOIN {{raw_ticks}} t
    ON pair = currency_pair
    AND event_time BETWEEN r.ingested_at - INTERVAL 5 MINUTE AND r.ingested_at + INTERVAL 5 MINUTE
WHERE r.source = 'coinbase' AND rate > 0 AND price_usd > 0
GROUP BY 1, 2, 3
