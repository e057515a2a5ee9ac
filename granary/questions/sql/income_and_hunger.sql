SELECT area_code, area, region, year, gdp_cap_ppp, pou_pct, population / 1e6 AS population_m
FROM food_security_view
SEMI JOIN country_view USING (area_code)
LEFT JOIN population_view USING (area_code, year)
WHERE gdp_cap_ppp IS NOT NULL AND pou_pct IS NOT NULL
QUALIFY year = max(year) OVER (PARTITION BY area_code)
