WITH pairs(fit, area_code, area, x, y, logarithmic, notable) AS (
    SELECT 'income_hunger', area_code, area, gdp_cap_ppp, pou_pct, true, true FROM income_and_hunger
    UNION ALL
    SELECT 'nitrogen_yield', area_code, area, n_kg_per_ha, cereal_yield_t_ha, true, area_harvested_ha >= 1e6
    FROM nitrogen_and_yield
    UNION ALL
    SELECT 'income_emissions', area_code, area, gdp_cap_ppp, agrifood_t_per_cap, true, true FROM emissions_per_head
    UNION ALL
    SELECT 'supply_stunting', area_code, area, des_adequacy_pct, stunting_pct, false, true FROM stunting_and_supply
    UNION ALL
    SELECT 'sanitation_stunting', area_code, area, sanitation_basic_pct, stunting_pct, false, true
    FROM stunting_and_supply
    UNION ALL
    SELECT 'irrigation_yield', area_code, area, if(irrigation_share_pct > 100, 100, irrigation_share_pct),
           cereal_yield_t_ha, false, true
    FROM irrigation_and_yield
)
SELECT *, if(logarithmic, log10(x), x) AS line_x, if(logarithmic, log10(y), y) AS line_y
FROM pairs
WHERE x + y IS NOT NULL AND (NOT logarithmic OR least(x, y) > 0)
