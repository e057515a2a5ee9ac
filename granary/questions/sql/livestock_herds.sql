WITH herds AS (
    SELECT item_code, item, year, element_code, value,
           value / if(element_code = 5111, 1e6, 1e3) AS head_m,
           year = min(year) OVER () AS is_base
    FROM observation
    JOIN dim_item USING (domain, item_code)
    WHERE (domain, area_code) = ('QCL', 5000)
      AND element_code IN (5111, 5112) AND item_code IN ('866', '976', '1016', '1034', '1057')
)
SELECT * EXCLUDE (is_base),
       100 * head_m / nullif(max(head_m) FILTER (is_base) OVER (PARTITION BY item_code, element_code), 0) AS herd_index
FROM herds
