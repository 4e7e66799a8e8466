SELECT line_id, max(number) FILTER (field = 'rate') AS rate, max(number) FILTER (field = 'prev_rate') AS prev_rate,
    max(number) FILTER (field = 'pct_change') AS pct_change, (count(*) FILTER (kind = 'bad'))::INT AS bad_values
FROM (SELECT *, if(kind IN ('number', 'infinite'), try_cast(text AS DOUBLE), NULL) AS number FROM {{imported_numbers}})
GROUP BY line_id
