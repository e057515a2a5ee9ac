WITH land AS (
    SELECT *, max(year) OVER () AS to_year
    FROM world_and_continents
    JOIN land_view USING (area_code)
    WHERE year IN (1990, 2000, 2010, 2020, 2022, 2023)
), ends AS (
    SELECT area_code, region, to_year,
           arg_min(cropland_kha, year) AS crop0, arg_max(cropland_kha, year) AS crop1,
           arg_min(forest_kha, year) AS for0, arg_max(forest_kha, year) AS for1,
           arg_min(pastures_kha, year) AS past0, arg_max(pastures_kha, year) AS past1
    FROM land
    WHERE year IN (1990, to_year)
    GROUP BY ALL
)
SELECT *,
       100 * (crop1 / nullif(crop0, 0) - 1) AS cropland_chg_pct,
       100 * (for1 / nullif(for0, 0) - 1) AS forest_chg_pct,
       (for1 - for0) / 1000 AS forest_chg_mha
FROM ends
