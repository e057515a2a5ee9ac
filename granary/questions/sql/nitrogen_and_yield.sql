WITH latest AS (SELECT * FROM fertilizer_view WHERE n_kg_per_ha IS NOT NULL QUALIFY year = max(year) OVER ())
SELECT area_code, area, region, year, n_kg_per_ha, yield_kg_ha / 1000 AS cereal_yield_t_ha, area_harvested_ha
FROM latest
JOIN cereal_rows USING (area_code, year)
JOIN country_view USING (area_code)
WHERE n_kg_per_ha > 0 AND area_harvested_ha >= 50000
