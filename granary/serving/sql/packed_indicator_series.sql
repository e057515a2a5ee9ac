SELECT area_code,
       list(year ORDER BY year) AS years,
       list(cereal_production_mt ORDER BY year) AS cereal_production_mt,
       list(cereal_yield_t_ha ORDER BY year) AS cereal_yield_t_ha,
       list(population_m ORDER BY year) AS population_m,
       list(pou_pct ORDER BY year) AS pou_pct,
       list(temp_change_c ORDER BY year) AS temp_change_c,
       list(agrifood_t_per_cap ORDER BY year) AS agrifood_t_per_cap
FROM indicator_panel
GROUP BY area_code
