PIVOT (SELECT area_code, year, element_code, value FROM observation WHERE domain = 'ET' AND item_code = '7020')
ON element_code IN (7271 AS temp_change_c, 6078 AS temp_change_sd)
USING max(value)
