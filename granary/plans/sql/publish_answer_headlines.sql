SELECT question, metric,
       if(question = 'q02', (SELECT area FROM top_cereal_producers WHERE rank = 1), NULL) AS subject,
       value::DOUBLE AS value
FROM (
    SELECT 'q01', 'latest_year', max(year)::DOUBLE FROM world_cereals
    UNION ALL SELECT 'q01', 'production_mt_latest', last(production_mt ORDER BY year) FROM world_cereals
    UNION ALL SELECT 'q01', 'yield_t_ha_latest', last(yield_t_ha ORDER BY year) FROM world_cereals
    UNION ALL SELECT 'q02', 'top_share_pct', max(share_pct) FROM top_cereal_producers WHERE rank = 1
    UNION ALL SELECT 'q04', 'p90_yield', max(frontier_t_ha) FROM maize_yield_gap
    UNION ALL SELECT 'q06', 'meat_mt_latest', sum(production_mt)
        FROM meat_mix WHERE year = (SELECT max(year) FROM meat_mix)
    UNION ALL SELECT 'q08', 'world_pou_latest', last(pou_pct ORDER BY year)
        FROM undernourishment WHERE area_code = 5000
    UNION ALL SELECT 'q08', 'world_undernourished_m', last(undernourished_m ORDER BY year)
        FROM undernourishment WHERE area_code = 5000
    UNION ALL SELECT 'q09', 'latest_year', max(year) FROM undernourishment_change
    UNION ALL SELECT 'q13', 'world_obesity_latest', last(obesity_pct ORDER BY year)
        FROM obesity_trends WHERE area_code = 5000
    UNION ALL SELECT 'q15', 'world_unaffordable_pct', last(unaffordable_pct ORDER BY year)
        FROM healthy_diet_view WHERE area_code = 5000
    UNION ALL SELECT 'q15', 'world_unaffordable_m', last(unaffordable_m ORDER BY year)
        FROM healthy_diet_view WHERE area_code = 5000
    UNION ALL SELECT 'q16', 'world_n_kg_ha', last(n_kg_per_ha ORDER BY year)
        FROM nitrogen_by_region WHERE area_code = 5000
    UNION ALL SELECT 'q21', 'world_temp_change_5yr', last(recent_mean_c ORDER BY year)
        FROM regional_warming WHERE area_code = 5000
    UNION ALL SELECT 'q22', 'world_agrifood_gt', last(agrifood_gt ORDER BY year)
        FROM agrifood_emissions WHERE area_code = 5000
    UNION ALL SELECT 'q22', 'world_agrifood_share', last(agrifood_share_pct ORDER BY year)
        FROM agrifood_emissions WHERE area_code = 5000
    UNION ALL SELECT 'q24', 'share_negative_r', avg(if(r < 0, 100, 0)) FROM heat_sensitivity
    UNION ALL SELECT 'q26', 'world_kg_per_capita', last(kg_per_capita ORDER BY year)
        FROM cereal_per_head WHERE area_code = 5000
    UNION ALL SELECT 'q30', 'countries_lagging', count(*) FROM output_versus_population WHERE gap_pp < 0
    UNION ALL SELECT question, metric, r
        FROM cross_country_fits
        JOIN (
            VALUES ('q11', 'r_income_pou', 'income_hunger'),
                   ('q12', 'r_adequacy_stunting', 'supply_stunting'),
                   ('q12', 'r_sanitation_stunting', 'sanitation_stunting'),
                   ('q17', 'r_n_yield', 'nitrogen_yield'),
                   ('q19', 'r_irrigation_yield', 'irrigation_yield'),
                   ('q23', 'r_income_agrifood', 'income_emissions')
        ) AS relations(question, metric, fit) USING (fit)
) AS headlines(question, metric, value)
