WITH facts AS (SELECT domain, area_code, item_code, element_code, year, value FROM observation)
SELECT 'orphan_area_codes' AS check_name, * FROM facts ANTI JOIN dim_area USING (area_code)
UNION ALL
SELECT 'orphan_item_codes', * FROM facts ANTI JOIN dim_item USING (domain, item_code)
UNION ALL
SELECT 'negative_quantities', * FROM facts WHERE value < 0 AND domain IN ('QCL', 'RFN', 'RL', 'OA', 'PP', 'CAHD')
UNION ALL
SELECT 'prevalence_in_0_100', *
FROM facts
WHERE value NOT BETWEEN 0 AND 100 AND domain IN ('FS', 'CAHD') AND element_code = 6121
  AND item_code IN ('210041', '210091', '210091F', '210091M', '210401', '21025', '21041', '21042', '21043', '21047',
                    '21048', '7005')
UNION ALL
SELECT 'cereal_yield_identity', 'QCL', area_code, '1717', 5510, year, production_t
FROM testable_cereal_rows
WHERE broken
