WITH residuals AS (
    SELECT *, round(line_y - intercept - slope * line_x, 12) AS residual, unnest(['high', 'low']) AS side
    FROM relation_points
    JOIN cross_country_fits USING (fit)
    WHERE fit IN ('income_hunger', 'nitrogen_yield') AND notable AND slope IS NOT NULL
)
SELECT fit, side, (row_number() OVER extremes)::INTEGER AS rank, area_code, area, x, y, residual
FROM residuals
WINDOW extremes AS (PARTITION BY fit, side ORDER BY if(side = 'high', -residual, residual), area_code)
QUALIFY rank <= 3
