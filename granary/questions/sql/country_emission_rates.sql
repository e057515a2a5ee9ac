SELECT area_code, area, region, year,
       1000 * agrifood_kt_co2eq / population AS agrifood_t_per_cap,
       1000 * farm_gate_kt_co2eq / population AS farm_gate_t_per_cap,
       population / 1e6 AS population_m,
       gdp_cap_ppp
FROM emissions_view
JOIN population_view USING (area_code, year)
JOIN country_view USING (area_code)
LEFT JOIN food_security_rows USING (area_code, year)
WHERE population > 1e6
