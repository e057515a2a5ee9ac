PIVOT (SELECT area_code, year, item_code, value FROM observation WHERE domain = 'FS')
ON item_code IN (
    '210041' AS pou_pct, '210011' AS undernourished_m, '210040' AS pou_annual_pct,
    '210010' AS undernourished_annual_m, '21010' AS des_adequacy_pct, '22000' AS des_kcal, '21013' AS protein_g,
    '21014' AS animal_protein_g, '21012' AS cereal_share_pct, '210091' AS fies_mod_sev_pct,
    '210091F' AS fies_mod_sev_f_pct, '210091M' AS fies_mod_sev_m_pct, '210401' AS fies_severe_pct,
    '22013' AS gdp_cap_ppp, '21035' AS cereal_import_dep_pct, '21034' AS published_irrigation_pct,
    '21033' AS food_import_share_pct, '21025' AS stunting_pct, '21041' AS overweight_u5_pct,
    '21042' AS obesity_pct, '21043' AS anemia_pct, '21047' AS water_basic_pct, '21048' AS sanitation_basic_pct,
    '21031' AS supply_variability_kcal
)
USING max(value)
