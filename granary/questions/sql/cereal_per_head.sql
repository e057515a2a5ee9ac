SELECT area_code, region, year,
       1000 * production_t / nullif(population, 0) AS kg_per_capita,
       production_t / 1e6 AS production_mt,
       population / 1e6 AS population_m
FROM world_and_continents
JOIN cereal_rows USING (area_code)
JOIN population_view USING (area_code, year)
