SELECT area_code, region, year, n_kg_per_ha, p2o5_kg_per_ha, k2o_kg_per_ha,
       n_use_t / 1e6 AS n_use_mt,
       n_kg_per_ha / nullif(arg_min(n_kg_per_ha, year) OVER (PARTITION BY area_code), 0) AS n_multiple
FROM world_and_continents
JOIN fertilizer_view USING (area_code)
WHERE n_kg_per_ha IS NOT NULL
