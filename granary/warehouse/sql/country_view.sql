SELECT area_code, area, iso3, region, subregion, is_ldc, is_lldc, is_sids
FROM dim_area
WHERE is_aggregate = 0 AND region IS NOT NULL
