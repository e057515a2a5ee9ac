WITH latest AS (
    SELECT *
    FROM price_view
    WHERE item_code IN ('15', '27', '56', '116', '236', '882', '1062')
    QUALIFY year = max(year) OVER (PARTITION BY item_code)
)
SELECT item_code, item, area_code, area, region, year, usd_per_tonne,
       median(usd_per_tonne) OVER staple AS item_median,
       quantile_cont(usd_per_tonne, 0.9) OVER staple / quantile_cont(usd_per_tonne, 0.1) OVER staple AS p90_p10_ratio
FROM latest
JOIN dim_area USING (area_code)
WHERE usd_per_tonne > 0 AND region IS NOT NULL
WINDOW staple AS (PARTITION BY item_code)
