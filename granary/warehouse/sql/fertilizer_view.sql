PIVOT (SELECT area_code, year, item_code || '/' || element_code AS series, value FROM observation WHERE domain = 'RFN')
ON series IN (
    '3102/5157' AS n_use_t, '3103/5157' AS p2o5_use_t, '3104/5157' AS k2o_use_t,
    '3102/5159' AS n_kg_per_ha, '3103/5159' AS p2o5_kg_per_ha, '3104/5159' AS k2o_kg_per_ha
)
USING max(value)
