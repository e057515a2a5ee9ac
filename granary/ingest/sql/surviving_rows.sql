SELECT *
FROM judged_rows
WHERE outcome = 'usable'
QUALIFY row_id = min(row_id) OVER (PARTITION BY domain, area_code, item_code, element_code, year)
