SELECT area_code, item_code, year,
       production_t / 1e6 AS production_mt, area_harvested_ha / 1e6 AS area_mha, yield_kg_ha / 1000 AS yield_t_ha
FROM production_view
SEMI JOIN area_directory USING (area_code)
WHERE year >= 1961
  AND item_code IN ('15', '27', '44', '56', '79', '83', '116', '125', '156', '236', '254', '486',
                    '1717', '1720', '1726', '1735', '1738', '1765', '1780', '1783')
