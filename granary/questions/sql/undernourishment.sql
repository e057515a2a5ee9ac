SELECT area_code, region, year, pou_pct, undernourished_m,
       first_value(year) OVER (PARTITION BY area_code ORDER BY pou_pct, year) AS low_year
FROM world_and_continents
JOIN food_security_rows USING (area_code)
WHERE pou_pct IS NOT NULL
