SELECT area_code, region, year,
       agrifood_kt_co2eq / 1e6 AS agrifood_gt,
       farm_gate_kt_co2eq / 1e6 AS farm_gate_gt,
       land_use_change_kt_co2eq / 1e6 AS luc_gt,
       pre_post_kt_co2eq / 1e6 AS pre_post_gt,
       100 * agrifood_kt_co2eq / nullif(all_sectors_kt_co2eq, 0) AS agrifood_share_pct
FROM world_and_continents
JOIN emissions_view USING (area_code)
WHERE agrifood_gt IS NOT NULL
