SELECT area_code, item_code, item, year, value AS usd_per_tonne
FROM observation
JOIN dim_item USING (domain, item_code)
WHERE domain = 'PP' AND element_code = 5532
