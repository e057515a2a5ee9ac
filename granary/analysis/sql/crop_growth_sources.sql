SELECT * EXCLUDE (to_year)
FROM crop_growth_since_2000
SEMI JOIN country_view USING (area_code)
WHERE to_year = 2024
