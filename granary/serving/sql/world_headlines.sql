SELECT production_t / 1e6 AS cereal_production_mt,
       yield_kg_ha / 1000 AS cereal_yield_t_ha,
       pou_pct,
       undernourished_m,
       agrifood_kt_co2eq / 1e6 AS agrifood_gt,
       temp_change_c,
       unaffordable_pct
FROM cereal_rows
JOIN food_security_rows USING (area_code, year)
JOIN temperature_view USING (area_code, year)
JOIN emissions_view USING (area_code)
JOIN healthy_diet_view USING (area_code)
WHERE area_code = 5000 AND (cereal_rows.year, emissions_view.year, healthy_diet_view.year) = (2024, 2023, 2025)
