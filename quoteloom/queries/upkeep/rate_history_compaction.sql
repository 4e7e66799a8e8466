SELECT id, currency_pair, rate_date, source, rate, count(*) OVER copies AS copies,
    count(DISTINCT rate) OVER copies AS distinct_rates
FROM unified_rates
WINDOW copies AS (
    PARTITION BY currency_pair, rate_date, source,
        if(currency_pair IS NULL OR rate_date IS NULL OR source IS NULL, id, NULL)
)
QUALIFY row_number() OVER (copies ORDER BY transformed_at DESC NULLS LAST, id DESC) = 1
