-- Every subject view side by side, for each area and year with any fact.
SELECT *
FROM (SELECT DISTINCT area_code, year FROM observation)
LEFT JOIN cereal_rows USING (area_code, year)
LEFT JOIN population_view USING (area_code, year)
LEFT JOIN land_view USING (area_code, year)
LEFT JOIN fertilizer_view USING (area_code, year)
LEFT JOIN temperature_view USING (area_code, year)
LEFT JOIN emissions_view USING (area_code, year)
LEFT JOIN healthy_diet_view USING (area_code, year)
LEFT JOIN food_security_rows USING (area_code, year)
