WITH names(fit) AS (
    VALUES ('income_hunger'), ('nitrogen_yield'), ('income_emissions'),
           ('supply_stunting'), ('sanitation_stunting'), ('irrigation_yield')
)
SELECT fit,
       count(x) AS n,
       if(count(DISTINCT x) > 1, regr_slope(line_y, line_x), NULL) AS slope,
       avg(line_y) - slope * avg(line_x) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(line_y, line_x), NULL) AS r,
       if(bool_and(logarithmic), 100 * (2 ^ slope - 1), NULL) AS doubling_effect_pct
FROM names
LEFT JOIN relation_points USING (fit)
GROUP BY fit
