SELECT area_code, area, region, year, des_adequacy_pct, stunting_pct, sanitation_basic_pct, water_basic_pct
FROM food_security_view
SEMI JOIN country_view USING (area_code)
WHERE des_adequacy_pct IS NOT NULL AND stunting_pct IS NOT NULL
QUALIFY year = max(year) OVER (PARTITION BY area_code)
