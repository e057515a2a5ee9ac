SELECT domain, area_code, item_code, element_code, year, year_label, value, flag, note, row_id FROM surviving_rows
