SELECT area_code, area AS region
FROM dim_area
WHERE area_code IN (5000, 5100, 5200, 5300, 5400, 5500)
