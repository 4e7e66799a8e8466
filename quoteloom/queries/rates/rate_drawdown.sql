WITH days AS {{daily_rates}}, falls AS (
    SELECT *, max(rate) OVER (PARTITION BY currency_pair ORDER BY rate_date) AS peak,
        100 * ((peak - rate) / peak) AS fall
    FROM days
), troughs AS (
    FROM falls QUALIFY row_number() OVER (PARTITION BY currency_pair ORDER BY round(fall, 11) DESC, rate_date) = 1
)
SELECT currency_pair, fall AS drawdown_pct, min(d.rate_date) FILTER (fall > 0 AND d.rate = peak) AS peak_date,
    min(t.rate_date) FILTER (fall > 0) AS trough_date,
    min(d.rate_date) FILTER (fall > 0 AND d.rate >= peak AND d.rate_date > t.rate_date) AS recovery_date
FROM troughs t JOIN days d USING (currency_pair)
GROUP BY ALL
