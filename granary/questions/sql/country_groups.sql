WITH members AS (
    SELECT *,
           CASE WHEN is_ldc = 1 THEN 1 WHEN is_sids = 1 THEN 2 WHEN is_lldc = 1 THEN 3 ELSE 4 END AS position
    FROM latest_country_indicators
), names(position, grp) AS (
    VALUES (1, 'Least developed'), (2, 'Small island'), (3, 'Land-locked developing'), (4, 'Other')
)
SELECT grp,
       count(area_code) AS n,
       median(pou_pct) AS pou_pct,
       median(fies_mod_sev_pct) AS fies_mod_sev_pct,
       median(stunting_pct) AS stunting_pct,
       median(unaffordable_pct) AS unaffordable_pct,
       median(cereal_import_dep_pct) AS cereal_import_dep_pct,
       median(cereal_yield_t_ha) AS cereal_yield_t_ha
FROM names
LEFT JOIN members USING (position)
GROUP BY grp
