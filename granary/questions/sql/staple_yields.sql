SELECT area_code, region, item_code, item, year,
       yield_kg_ha / 1000 AS yield_t_ha,
       yield_kg_ha / nullif(max(yield_kg_ha) FILTER (year = 1961) OVER series, 0) AS multiple_since_1961,
       CASE WHEN yield_kg_ha IS NOT NULL THEN rank() OVER rivals END::INTEGER AS rank
FROM crop_rows
JOIN world_and_continents USING (area_code)
JOIN dim_item USING (item_code)
WHERE domain = 'QCL' AND item_code IN ('15', '27', '56') AND area_code <> 5000
WINDOW series AS (PARTITION BY area_code, item_code),
       rivals AS (PARTITION BY item_code, year ORDER BY yield_kg_ha DESC NULLS LAST)
