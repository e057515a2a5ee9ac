SELECT domain, area_code, item_code, element_code, year, value,
       lag(year) OVER series AS previous_year,
       lag(value) OVER series AS previous_value,
       if(row_number() OVER series >= 3, avg(value) OVER (series ROWS 4 PRECEDING), NULL) AS rolling5,
       100 * value / nullif(first_value(value) OVER series, 0) AS index_first
FROM observation
WINDOW series AS (PARTITION BY domain, area_code, item_code, element_code ORDER BY year)
