SELECT * EXCLUDE (item_code)
FROM world_and_continents
JOIN crop_growth_since_2000 USING (area_code)
WHERE item_code = '1717' AND to_year = (SELECT max(year) FROM cereal_rows WHERE area_code = 5000)
