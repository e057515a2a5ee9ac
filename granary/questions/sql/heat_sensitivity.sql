-- The quadratic's two slopes solve its centred normal equations by Cramer's rule.
WITH harvests AS (
    SELECT area_code, area_harvested_ha, yield_kg_ha AS y, temp_change_c,
           (year - 2005)::DOUBLE AS t, t * t AS u
    FROM crop_rows
    JOIN temperature_view USING (area_code, year)
    WHERE item_code = '15' AND year >= 1990 AND area_harvested_ha >= 200000 AND y + temp_change_c IS NOT NULL
), fits AS (
    SELECT area_code, avg(y) AS mean_y, avg(t) AS mean_t, avg(u) AS mean_u,
           var_pop(t) * var_pop(u) - covar_pop(t, u) ^ 2 AS determinant,
           (covar_pop(t, y) * var_pop(u) - covar_pop(u, y) * covar_pop(t, u)) / determinant AS slope_t,
           (covar_pop(u, y) * var_pop(t) - covar_pop(t, y) * covar_pop(t, u)) / determinant AS slope_u
    FROM harvests
    GROUP BY area_code
    HAVING count(*) >= 20
), anomalies AS (
    SELECT *, 100 * (y / nullif(mean_y + slope_t * (t - mean_t) + slope_u * (u - mean_u), 0) - 1) AS anomaly
    FROM harvests
    JOIN fits USING (area_code)
)
SELECT area_code, area, region,
       CASE WHEN min(temp_change_c) < max(temp_change_c) AND count(anomaly) = count(*) AND max(abs(anomaly)) > 1e-6
            THEN corr(anomaly, temp_change_c) END AS r,
       count(*) AS n,
       avg(area_harvested_ha) AS mean_area_ha
FROM anomalies
JOIN country_view USING (area_code)
GROUP BY ALL
