SELECT * EXCLUDE (prev_nan_rows, pct_nan_rows) FROM {{rates_verify}} ORDER BY currency_pair, id
