SELECT area_code, region, year,
       100 * urban_population / nullif(population, 0) AS urban_share_pct,
       1000 * agri_land_kha / nullif(population, 0) AS agri_ha_per_capita
FROM world_and_continents
JOIN population_view USING (area_code)
LEFT JOIN land_view USING (area_code, year)
WHERE urban_population IS NOT NULL
