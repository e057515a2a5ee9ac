SELECT item_code, item, year,
       value / 1e6 AS production_mt,
       100 * value / nullif(sum(value) OVER (PARTITION BY year), 0) AS share_pct
FROM observation
JOIN dim_item USING (domain, item_code)
WHERE (domain, area_code, element_code) = ('QCL', 5000, 5510) AND item_code IN ('1035', '1806', '1807', '1808')
