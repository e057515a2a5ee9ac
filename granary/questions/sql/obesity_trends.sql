SELECT area_code, region, year, obesity_pct,
       obesity_pct - arg_min(obesity_pct, year) OVER (PARTITION BY area_code) AS rise_pp
FROM world_and_continents
JOIN food_security_rows USING (area_code)
WHERE obesity_pct IS NOT NULL
