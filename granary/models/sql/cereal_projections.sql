SELECT * EXCLUDE (item_code)
FROM world_and_continents
JOIN output_projections USING (area_code)
WHERE item_code = '1717'
