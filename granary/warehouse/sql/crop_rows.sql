SELECT area_code, item_code, year,
       max(value) FILTER (element_code = 5312) AS area_harvested_ha,
       max(value) FILTER (element_code = 5412) AS yield_kg_ha,
       max(value) FILTER (element_code = 5510) AS production_t
FROM observation
WHERE domain = 'QCL' AND element_code IN (5312, 5412, 5510)
GROUP BY ALL
