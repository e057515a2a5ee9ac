SELECT area_code,
       count(*) AS n_years,
       min(year) AS first_year,
       min(year) FILTER (poultry.value > pig.value) AS crossover_year
FROM observation AS poultry
JOIN observation AS pig USING (domain, area_code, element_code, year)
WHERE domain = 'QCL' AND element_code = 5510 AND poultry.item_code = '1808' AND pig.item_code = '1035'
GROUP BY area_code
