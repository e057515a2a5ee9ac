WITH scores AS (
    SELECT area_code, avg(z) AS score, count(*)::INTEGER AS n_indicators FROM indicator_z_scores GROUP BY ALL
)
SELECT area_code, area, region, score, n_indicators, pou_pct, stunting_pct, cereal_import_dep_pct, unaffordable_pct,
       agrifood_t_per_cap, obesity_pct, cereal_yield_t_ha, des_adequacy_pct
FROM latest_country_indicators
JOIN scores USING (area_code)
WHERE n_indicators >= 6
