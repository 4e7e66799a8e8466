WITH pairings AS (
    SELECT f.currency_pair, row_number() OVER in_order AS position, f.base, f.quote, above.rate / below.rate AS ratio,
        lag(above.rate / below.rate) OVER in_order AS previous, above.rate_date
    FROM cross_formulas f
    JOIN unified_rates above ON above.currency_pair = f.numerator_pair
    JOIN unified_rates below ON below.currency_pair = f.denominator_pair AND below.rate_date = above.rate_date
    WHERE below.rate <> 0 AND above.rate_date >= DATE '2025-02-10'
    WINDOW in_order AS (PARTITION BY f.currency_pair ORDER BY above.rate_date, above.id, below.id)
)
SELECT currency_pair, "position", base, quote, ratio AS rate, previous AS prev_rate,
    round(try_cast(100 * (ratio - previous) / previous AS DECIMAL(38, 12)), 4)::DOUBLE AS pct_change,
    rate_date, 'derived_frankfurter' AS source
FROM pairings
