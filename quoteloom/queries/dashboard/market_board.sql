WITH cards AS (
    SELECT 'live' AS board, "position", pair, price_usd::DECIMAL(30, 12) AS price, pct_from_vwap::DOUBLE AS moved
    FROM {{stream_snapshot}}
    WHERE "position" <= 3
    UNION ALL
    SELECT 'daily', row_number() OVER (ORDER BY source NULLS LAST, currency_pair) AS place, currency_pair,
        rate::DECIMAL(30, 12), nullif(pct_change, 'nan'::DOUBLE)
    FROM {{rate_snapshot}}
    QUALIFY place <= 6
)
SELECT board, "position", pair, coalesce(format('${:,.2f}', round_even(price * 100, 0) / 100), 'n/a') AS price_text,
    coalesce(moved, 0) AS change, if(board = 'daily' AND moved IS NOT NULL, '24h', 'signal') AS label,
    change >= 0 AS is_up
FROM cards
