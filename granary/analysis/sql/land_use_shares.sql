WITH uses AS (
    SELECT area_code, year,
           unnest(['cropland', 'pasture', 'forest', 'other']) AS land_use,
           unnest([cropland_kha, pastures_kha, forest_kha, land_area_kha - cropland_kha - pastures_kha - forest_kha])
               AS kha
    FROM land_view
)
SELECT *, 100 * kha / nullif(sum(kha) OVER (PARTITION BY area_code, year), 0) AS share_pct
FROM uses
