-- Rows of `accepted` with their prices rounded to six places, and in whole millionths.
SELECT * REPLACE (try_cast(price_usd::VARCHAR AS DECIMAL(18, 6)) AS price_usd),
    (least(accepted.price_usd, 1e22)::VARCHAR::DECIMAL(38, 6) * 1000000)::HUGEINT AS units
FROM accepted
