SELECT area_code, region, n, trend_pct_per_year, latest_year, latest_mt, year AS horizon_year, projected_mt
FROM cereal_projections
WHERE year = 2030
