WITH world AS (SELECT * FROM cereal_rows WHERE area_code = 5000)
SELECT now.year,
       now.production_t / 1e6 AS production_mt,
       now.area_harvested_ha / 1e6 AS area_mha,
       now.yield_kg_ha / 1000 AS yield_t_ha,
       100 * now.production_t / nullif(base.production_t, 0) AS production_index,
       100 * now.area_harvested_ha / nullif(base.area_harvested_ha, 0) AS area_index,
       100 * now.yield_kg_ha / nullif(base.yield_kg_ha, 0) AS yield_index
FROM world AS now
LEFT JOIN world AS base ON base.area_code = now.area_code AND base.year = 1961
