WITH accepted AS (SELECT seq AS id, * EXCLUDE (seq) FROM {{validate_ticks}} WHERE reject_reason IS NULL)
FROM {{written_ticks}}
