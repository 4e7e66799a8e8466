FROM unified_rates
WHERE currency_pair IS NOT NULL AND rate_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY currency_pair ORDER BY rate_date DESC, transformed_at DESC NULLS LAST, id DESC
) = 1
