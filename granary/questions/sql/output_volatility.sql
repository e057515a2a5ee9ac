WITH residuals AS (
    SELECT area_code, production_t,
           production_t - avg(production_t) OVER country
               - regr_slope(production_t, year) OVER country * (year - avg(year) OVER country) AS residual
    FROM cereal_rows
    WHERE year BETWEEN 2010 AND 2024 AND production_t IS NOT NULL
    WINDOW country AS (PARTITION BY area_code)
    QUALIFY count(*) OVER country >= 12
)
SELECT area_code, area, region,
       count(*) AS n,
       avg(production_t) / 1e6 AS mean_mt,
       100 * stddev_samp(residual) / avg(production_t) AS detrended_cv_pct
FROM residuals
JOIN country_view USING (area_code)
GROUP BY ALL
HAVING avg(production_t) >= 1e6
