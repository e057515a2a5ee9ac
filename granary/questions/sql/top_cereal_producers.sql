WITH world AS (
    SELECT year, production_t AS world_t FROM cereal_rows WHERE area_code = 5000 QUALIFY year = max(year) OVER ()
)
SELECT (row_number() OVER (ORDER BY production_t DESC NULLS LAST, area_code))::INTEGER AS rank,
       area_code, area, region, year,
       production_t / 1e6 AS production_mt,
       100 * production_t / nullif(world_t, 0) AS share_pct
FROM cereal_rows
JOIN country_view USING (area_code)
JOIN world USING (year)
QUALIFY rank <= 15
