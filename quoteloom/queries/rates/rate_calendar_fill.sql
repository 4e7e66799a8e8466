WITH days AS {{daily_rates}}, calendar AS (
    SELECT currency_pair,
        unnest(generate_series(min(rate_date), DATE '2025-03-12', INTERVAL 1 DAY))::DATE AS calendar_date
    FROM days
    GROUP BY currency_pair
)
SELECT c.currency_pair, calendar_date, rate, rate_date, (calendar_date - rate_date)::INT AS age_days
FROM calendar c ASOF JOIN days d ON c.currency_pair = d.currency_pair AND calendar_date >= rate_date
