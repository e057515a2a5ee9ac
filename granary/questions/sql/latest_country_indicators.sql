WITH security AS (
    SELECT area_code,
           arg_max(COLUMNS('^(pou|stunting|cereal_import_dep|obesity|des_adequacy|fies_mod_sev)_pct$'), year)
    FROM food_security_view
    GROUP BY area_code
), diets AS (
    SELECT area_code, arg_max(unaffordable_pct, year) AS unaffordable_pct FROM healthy_diet_view GROUP BY ALL
), yields AS (
    SELECT area_code, arg_max(yield_kg_ha, year) / 1000 AS cereal_yield_t_ha FROM cereal_rows GROUP BY ALL
), rates AS (
    SELECT area_code, 1000 * agrifood_kt_co2eq / nullif(population, 0) AS agrifood_t_per_cap
    FROM emissions_view
    JOIN population_view USING (area_code, year)
    WHERE agrifood_kt_co2eq IS NOT NULL
    QUALIFY year = max(year) OVER (PARTITION BY area_code)
)
SELECT *
FROM country_view
JOIN security USING (area_code)
LEFT JOIN diets USING (area_code)
LEFT JOIN yields USING (area_code)
LEFT JOIN rates USING (area_code)
WHERE pou_pct IS NOT NULL
