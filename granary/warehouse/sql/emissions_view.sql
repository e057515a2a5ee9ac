PIVOT (SELECT area_code, year, item_code, value FROM observation WHERE domain = 'GT' AND element_code = 723113)
ON item_code IN (
    '6518' AS agrifood, '6996' AS farm_gate, '6516' AS land_use_change, '6517' AS pre_post, '6825' AS all_sectors,
    '5058' AS enteric, '5059' AS manure_mgmt, '5060' AS rice, '5061' AS synthetic_fert
)
USING max(value) AS kt_co2eq
