WITH animal_products AS (
    SELECT area_code, year,
           max(production_t / 1e6) FILTER (item_code = '1765') AS meat_production_mt,
           max(production_t / 1e6) FILTER (item_code = '1780') AS milk_production_mt
    FROM crop_rows
    GROUP BY ALL
), inputs AS (
    SELECT *,
           1000 / nullif(population, 0) AS per_head,
           100 / nullif(land_area_kha, 0) AS of_land,
           100 * irrigated_equipped_kha / nullif(arable_kha + coalesce(perm_crops_kha, 0), 0) AS irrigated_pct
    FROM all_measures
    SEMI JOIN population_view USING (area_code, year)
    SEMI JOIN area_directory USING (area_code)
    LEFT JOIN animal_products USING (area_code, year)
    WHERE year BETWEEN 1961 AND 2025
)
SELECT area_code, year,
       production_t / 1e6 AS cereal_production_mt,
       yield_kg_ha / 1000 AS cereal_yield_t_ha,
       area_harvested_ha / 1e6 AS cereal_area_mha,
       production_t * per_head AS cereal_kg_per_cap,
       meat_production_mt, milk_production_mt,
       population / 1e6 AS population_m,
       urban_population * per_head / 10 AS urban_share_pct,
       gdp_cap_ppp, pou_pct, undernourished_m, fies_mod_sev_pct, fies_severe_pct, des_adequacy_pct, stunting_pct,
       obesity_pct, anemia_pct, cereal_import_dep_pct, water_basic_pct, sanitation_basic_pct, cohd_ppp_per_day,
       unaffordable_pct, n_kg_per_ha,
       cropland_kha * of_land AS cropland_share_pct,
       forest_kha * of_land AS forest_share_pct,
       pastures_kha * of_land AS pasture_share_pct,
       if(irrigated_pct > 100, 100, irrigated_pct) AS irrigation_share_pct,
       100 * organic_agri_kha / nullif(agri_land_kha, 0) AS organic_share_pct,
       agri_land_kha * per_head AS agri_ha_per_cap,
       temp_change_c,
       agrifood_kt_co2eq / 1000 AS agrifood_mt_co2eq,
       agrifood_kt_co2eq * per_head AS agrifood_t_per_cap,
       farm_gate_kt_co2eq / 1000 AS farm_gate_mt_co2eq,
       100 * agrifood_kt_co2eq / nullif(all_sectors_kt_co2eq, 0) AS agrifood_share_pct
FROM inputs
