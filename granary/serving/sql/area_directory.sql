SELECT area_code, area, iso3, if(is_aggregate = 1, area, region) AS region, subregion,
       is_aggregate, is_ldc, is_lldc, is_sids
FROM dim_area
WHERE area_code IN (SELECT area_code FROM country_view UNION SELECT area_code FROM world_and_continents)
