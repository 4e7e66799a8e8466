SELECT currency_pair, min(calendar_date) AS gap_start, max(calendar_date) AS gap_end, count(*)::INT AS missing_days,
    (count(*) FILTER (isodow(calendar_date) <= 5))::INT AS missing_weekdays, gap_end = DATE '2025-03-12' AS is_open
FROM {{rate_calendar_fill}}
WHERE age_days > 0
GROUP BY currency_pair, rate_date
