SELECT item_code, item, year,
       median(usd_per_tonne) AS median,
       quantile_cont(usd_per_tonne, 0.25) AS q1,
       quantile_cont(usd_per_tonne, 0.75) AS q3,
       count(*) AS n
FROM price_view
WHERE usd_per_tonne > 0 AND item_code IN ('15', '27', '56')
GROUP BY ALL
HAVING n >= 15
