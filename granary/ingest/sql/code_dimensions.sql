SELECT 'item' AS dimension, domain, item_code AS code,
       first(item ORDER BY row_id) AS label, first(cpc_code ORDER BY row_id) AS extra
FROM surviving_rows
GROUP BY domain, item_code
UNION ALL
SELECT 'element', domain, element_code::VARCHAR, first(element ORDER BY row_id), first(unit ORDER BY row_id)
FROM surviving_rows
GROUP BY domain, element_code
UNION ALL
SELECT 'flag', domain, flag, description, NULL FROM flag_dimension
