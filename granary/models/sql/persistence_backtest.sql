SELECT region, year,
       count(*) AS n,
       avg(abs(yield_lag1 - target)) AS mae,
       sqrt(avg((yield_lag1 - target) ^ 2)) AS rmse,
       if(min(target) < max(target), 1 - rmse ^ 2 / var_pop(target), NULL) AS r2,
       100 * avg(abs((yield_lag1 - target) / target)) FILTER (target <> 0) AS mape_pct
FROM yield_forecast_features
JOIN dim_area USING (area_code)
GROUP BY region, year
