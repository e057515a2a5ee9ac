WITH readings AS (
    SELECT area_code, year, pou_pct, if(pou_pct IS NULL, NULL, year) AS pou_year,
           stunting_pct, obesity_pct, cereal_import_dep_pct, gdp_cap_ppp
    FROM food_security_view
    SEMI JOIN country_view USING (area_code)
)
SELECT area_code, year,
       last_value(COLUMNS(* EXCLUDE (area_code, year)) IGNORE NULLS) OVER (PARTITION BY area_code ORDER BY year)
FROM readings
