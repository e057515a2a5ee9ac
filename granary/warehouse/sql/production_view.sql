SELECT area_code, area, region, subregion, is_aggregate, item_code, item, year,
       area_harvested_ha, yield_kg_ha, production_t
FROM crop_rows
JOIN dim_area USING (area_code)
JOIN dim_item USING (item_code)
WHERE dim_item.domain = 'QCL'
