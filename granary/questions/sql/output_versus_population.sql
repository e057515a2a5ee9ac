WITH readings AS (
    SELECT area_code, year, production_t, population
    FROM cereal_rows
    JOIN population_view USING (area_code, year)
    WHERE production_t + population IS NOT NULL
)
SELECT area_code, area, region,
       100 * (later.production_t / base.production_t - 1) AS prod_growth_pct,
       100 * (later.population / nullif(base.population, 0) - 1) AS pop_growth_pct,
       later.population / 1e6 AS population_m,
       prod_growth_pct - pop_growth_pct AS gap_pp
FROM readings AS base
JOIN readings AS later USING (area_code)
JOIN country_view USING (area_code)
WHERE base.year = 2010 AND later.year = 2024 AND later.population >= 1e6 AND base.production_t >= 100000
