WITH growers AS (
    SELECT area_code, area, region, subregion,
           avg(yield_kg_ha / 1000) AS yield_t_ha, avg(area_harvested_ha) AS area_ha, avg(production_t) AS production_t
    FROM crop_rows
    JOIN country_view USING (area_code)
    WHERE item_code = '56' AND year IN (2022, 2023, 2024)
    GROUP BY ALL
    HAVING count(*) = 3 AND area_ha >= 100000
), with_frontier AS (
    SELECT *, quantile_cont(yield_t_ha, 0.9) OVER () AS frontier_t_ha FROM growers
)
SELECT *,
       frontier_t_ha - yield_t_ha AS gap_t_ha,
       100 * (1 - yield_t_ha / nullif(frontier_t_ha, 0)) AS gap_pct,
       if(gap_t_ha < 0, 0, gap_t_ha) * area_ha / 1e6 AS potential_extra_mt
FROM with_frontier
ORDER BY potential_extra_mt DESC NULLS LAST, area_code
LIMIT 20
