WITH latest AS (
    SELECT area_code, area, region, year, cereal_import_dep_pct, food_import_share_pct,
           population / 1e6 AS population_m
    FROM food_security_view
    SEMI JOIN country_view USING (area_code)
    LEFT JOIN population_view USING (area_code, year)
    WHERE cereal_import_dep_pct IS NOT NULL
    QUALIFY year = max(year) OVER (PARTITION BY area_code)
)
SELECT *, median(cereal_import_dep_pct) OVER (PARTITION BY region) AS region_median_pct
FROM latest
