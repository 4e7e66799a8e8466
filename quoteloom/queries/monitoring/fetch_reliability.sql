WITH requests AS (
    SELECT *, 'frankfurter' AS source, 'daily' AS poller, '$.rates' AS path FROM forex_responses
    UNION BY NAME
    SELECT *, 'coinbase' AS source, '$.data' AS path FROM spot_responses
)
SELECT source, poller, (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date, count(*) AS requests,
    count(*) FILTER (http_status < 400 AND CASE WHEN json_valid(body) THEN json_type(body, path) END = 'OBJECT')
        AS answered,
    count(*) FILTER (http_status IS NULL) AS timeouts, count(*) FILTER (http_status >= 400) AS http_errors,
    count(*) - answered - timeouts - http_errors AS bad_bodies
FROM requests
GROUP BY 1, 2, 3
