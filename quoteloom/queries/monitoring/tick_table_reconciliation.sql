WITH raw AS (
    SELECT coin, pair, price_usd, event_time, count(*) AS in_raw FROM {{raw_ticks}} GROUP BY ALL
), processed AS (
    SELECT coin, pair, price_usd, event_time, count(*) AS in_processed FROM {{processed_wall_times}} GROUP BY ALL
)
SELECT coin, pair, price_usd, event_time, coalesce(in_raw, 0) AS raw_rows, coalesce(in_processed, 0) AS processed_rows,
    CASE
        WHEN in_processed IS NULL THEN 'unprocessed' WHEN in_raw IS NULL THEN 'no_raw' ELSE 'count_differs'
    END AS finding
FROM raw FULL JOIN processed USING (coin, pair, price_usd, event_time)
WHERE in_raw IS DISTINCT FROM in_processed
