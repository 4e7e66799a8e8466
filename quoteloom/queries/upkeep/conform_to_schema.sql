WITH numbers AS (
    SELECT line_id, bool_or(kind IN ('bad', 'infinite')) AS has_bad, count(*) FILTER (kind = 'number') AS given,
        max(try_cast(text AS DECIMAL(18, 6))) FILTER (field = 'rate') AS rate,
        max(try_cast(text AS DECIMAL(18, 6))) FILTER (field = 'prev_rate') AS prev_rate,
        max(try_cast(text AS DECIMAL(10, 4))) FILTER (field = 'pct_change') AS pct_change
    FROM {{imported_numbers}}
    GROUP BY line_id
), judged AS (
    SELECT line_id, currency_pair, base, quote, n.rate, n.prev_rate, n.pct_change,
        try_cast(i.rate_date AS DATE) AS rate_date, source,
        CASE
            WHEN length(currency_pair) > 20 OR length(base) > 10 OR length(quote) > 10 OR length(source) > 50
                THEN 'too_long'
            WHEN has_bad THEN 'bad_number'
            WHEN list_count([n.rate, n.prev_rate, n.pct_change]) < given THEN 'overflow'
            WHEN try_cast(i.rate_date AS DATE)::VARCHAR IS DISTINCT FROM i.rate_date THEN 'bad_date'
        END AS reject_reason
    FROM rate_imports i JOIN numbers n USING (line_id)
)
SELECT judged.line_id, judged.reject_reason, accepted.* EXCLUDE (line_id, reject_reason)
FROM judged LEFT JOIN judged accepted ON accepted.line_id = judged.line_id AND accepted.reject_reason IS NULL
