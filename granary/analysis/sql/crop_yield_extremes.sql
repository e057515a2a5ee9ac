WITH sided AS (
    SELECT *, unnest(['top', 'bottom']) AS side
    FROM observation
    JOIN country_view USING (area_code)
    WHERE domain = 'QCL' AND element_code = 5412
)
SELECT item_code, year, side, (row_number() OVER extremes)::INTEGER AS rank, area_code, area, value / 1000 AS yield_t_ha
FROM sided
WINDOW extremes AS (PARTITION BY item_code, year, side ORDER BY if(side = 'top', -value, value), area_code)
QUALIFY rank <= 3
