SELECT item_code, item, count(DISTINCT area_code) AS n_areas, min(year) AS first_year, max(year) AS latest_year
FROM dim_item
LEFT JOIN commodity_panel USING (item_code)
WHERE domain = 'QCL'
  AND item_code IN ('15', '27', '44', '56', '79', '83', '116', '125', '156', '236', '254', '486',
                    '1717', '1720', '1726', '1735', '1738', '1765', '1780', '1783')
GROUP BY item_code, item
