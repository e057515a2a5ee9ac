SELECT area_code, region, year, organic_agri_kha, agri_land_kha,
       100 * organic_agri_kha / nullif(agri_land_kha, 0) AS organic_share_pct,
       organic_agri_kha / nullif(arg_min(organic_agri_kha, year) OVER (PARTITION BY area_code), 0) AS organic_multiple
FROM world_and_continents
JOIN land_view USING (area_code)
WHERE organic_agri_kha IS NOT NULL
