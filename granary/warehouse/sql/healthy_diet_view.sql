SELECT area_code, year,
       max(value) FILTER (item_code IN ('70040', '70043') AND element_code = 6226) AS cohd_ppp_per_day,
       max(value) FILTER (item_code = '7005' AND element_code = 6121) AS unaffordable_pct,
       max(value) FILTER (item_code = '7006' AND element_code = 6132) AS unaffordable_m
FROM observation
WHERE domain = 'CAHD'
GROUP BY ALL
