WITH latest AS (
    SELECT *
    FROM land_view
    WHERE irrigated_equipped_kha + arable_kha IS NOT NULL
    QUALIFY year = max(year) OVER (PARTITION BY area_code)
)
SELECT area_code, area, region, year,
       100 * irrigated_equipped_kha / nullif(arable_kha + coalesce(perm_crops_kha, 0), 0) AS irrigation_share_pct,
       yield_kg_ha / 1000 AS cereal_yield_t_ha,
       area_harvested_ha
FROM latest
JOIN cereal_rows USING (area_code, year)
JOIN country_view USING (area_code)
WHERE arable_kha > 0 AND area_harvested_ha >= 50000
