WITH multiples AS (
    SELECT area_code, item_code, later.year AS to_year,
           later.production_t / nullif(base.production_t, 0) AS p,
           later.area_harvested_ha / nullif(base.area_harvested_ha, 0) AS a,
           later.yield_kg_ha / nullif(base.yield_kg_ha, 0) AS y
    FROM crop_rows AS base
    JOIN crop_rows AS later USING (area_code, item_code)
    WHERE base.year = 2000 AND later.year > 2000
), logs AS (
    SELECT *, ln(if(p > 0, p, NULL)) AS log_p, ln(if(a > 0, a, NULL)) AS log_a, ln(if(y > 0, y, NULL)) AS log_y
    FROM multiples
)
SELECT area_code, item_code, to_year,
       100 * (p - 1) AS growth_pct,
       if(p = 1, 0, 100 * log_a / log_p) AS area_share,
       if(p = 1, 0, 100 * log_y / log_p) AS yield_share,
       100 * log_a AS area_contrib_pct,
       100 * log_y AS yield_contrib_pct
FROM logs
