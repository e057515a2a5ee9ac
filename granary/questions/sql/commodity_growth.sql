WITH ends AS (
    SELECT item_code, item,
           max(value / 1e6) FILTER (year = 2000) AS mt_2000,
           max(value / 1e6) FILTER (year = 2024) AS mt_2024
    FROM observation
    JOIN dim_item USING (domain, item_code)
    WHERE (domain, area_code, element_code) = ('QCL', 5000, 5510)
      AND regexp_full_match(item_code, '[0-9]+') AND try_cast(item_code AS DOUBLE) < 1700
    GROUP BY ALL
)
SELECT *, 100 * (mt_2024 / nullif(mt_2000, 0) - 1) AS growth_pct, mt_2024 - mt_2000 AS added_mt
FROM ends
WHERE mt_2000 IS NOT NULL AND mt_2024 >= 20
ORDER BY growth_pct DESC NULLS LAST, item_code
LIMIT 20
