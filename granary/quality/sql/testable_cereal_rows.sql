SELECT *,
       production_t > 0 AND abs(production_t - area_harvested_ha * yield_kg_ha / 1000) / production_t > 0.02 AS broken
FROM cereal_rows
JOIN dim_area USING (area_code)
WHERE is_aggregate = 0 AND area_harvested_ha > 1000 AND production_t + yield_kg_ha IS NOT NULL
