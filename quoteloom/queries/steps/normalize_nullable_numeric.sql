SELECT line_id, if(lower(trim(prev_rate)) = 'nan', NULL, prev_rate) AS prev_rate,
    if(lower(trim(pct_change)) = 'nan', NULL, pct_change) AS pct_change
FROM rate_imports
