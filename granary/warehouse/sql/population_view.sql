PIVOT (SELECT area_code, year, element_code, 1000 * value AS persons FROM observation WHERE domain = 'OA')
ON element_code IN (511 AS population, 551 AS rural_population, 561 AS urban_population)
USING max(persons)
