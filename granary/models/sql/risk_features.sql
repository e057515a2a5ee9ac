SELECT area_code, year,
       if(year < 2017, 'train', 'test') AS split,
       if(pou_pct >= 15, 1, 0) AS label,
       log_gdp_cap, cereal_kg_per_cap, cereal_import_dep_pct, food_import_share_pct, water_basic_pct,
       sanitation_basic_pct, urban_share, irrigation_share, n_kg_per_ha, temp_change_c, cereal_yield_t_ha,
       agrifood_t_per_cap, forest_share, COLUMNS('^is_'), COLUMNS('^region_')
FROM feature_panel
WHERE pou_pct + log_gdp_cap IS NOT NULL
