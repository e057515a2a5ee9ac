PIVOT (SELECT area_code, year, item_code, value FROM observation WHERE domain = 'RL' AND element_code = 5110)
ON item_code IN (
    '6601' AS land_area_kha, '6610' AS agri_land_kha, '6620' AS cropland_kha, '6621' AS arable_kha,
    '6650' AS perm_crops_kha, '6655' AS pastures_kha, '6646' AS forest_kha, '6690' AS irrigated_equipped_kha,
    '6671' AS organic_agri_kha
)
USING max(value)
