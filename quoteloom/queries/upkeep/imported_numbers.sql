-- One row for each number column of each imported line, with what kind of text it holds.
SELECT line_id, unnest(['rate', 'prev_rate', 'pct_change']) AS field,
    lower(trim(unnest([rate, prev_rate, pct_change]), ' ')) AS text,
    CASE
        WHEN coalesce(text, '') IN ('', 'nan') THEN 'missing'
        WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?') THEN 'number'
        WHEN regexp_full_match(text, '[+-]?(inf|infinity)') THEN 'infinite'
        ELSE 'bad'
    END AS kind
FROM rate_imports
