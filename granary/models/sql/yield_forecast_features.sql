SELECT area_code, year,
       if(year < 2019, 'train', 'test') AS split,
       target,
       lag(target, 1) OVER history AS yield_lag1,
       lag(target, 2) OVER history AS yield_lag2,
       lag(target, 3) OVER history AS yield_lag3,
       (yield_lag1 + yield_lag2 + yield_lag3) / 3 AS yield_mean3,
       if(count(target) OVER last_five = 5, regr_slope(target, position) OVER last_five, NULL) AS yield_trend5,
       lag(n_kg_per_ha) OVER history AS n_lag1,
       lag(temp_change_c) OVER history AS temp_lag1,
       lag(irrigation_share) OVER history AS irrigation_lag1,
       log_population,
       COLUMNS('^region_')
FROM (
    SELECT *, cereal_yield_t_ha AS target, row_number() OVER (PARTITION BY area_code ORDER BY year) AS position
    FROM feature_panel
    WHERE cereal_area_ha >= 20000
)
WINDOW history AS (PARTITION BY area_code ORDER BY year),
       last_five AS (PARTITION BY area_code ORDER BY year ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY target + yield_mean3 IS NOT NULL
