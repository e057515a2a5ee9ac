SELECT * EXCLUDE (item_code) FROM crop_rows WHERE item_code = '1717'
