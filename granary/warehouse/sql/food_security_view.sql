SELECT area_code, area, region, subregion, is_aggregate, food_security_rows.* EXCLUDE (area_code)
FROM food_security_rows
JOIN dim_area USING (area_code)
