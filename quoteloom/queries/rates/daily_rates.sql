-- For each pair and date, the positive rate that was loaded last.
SELECT currency_pair, rate_date, rate
FROM unified_rates
WHERE rate > 0 AND currency_pair IS NOT NULL AND rate_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY currency_pair, rate_date ORDER BY transformed_at DESC NULLS LAST, id DESC) = 1
