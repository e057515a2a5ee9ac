WITH points AS (
    SELECT area_code, item_code, year, production_t / 1e6 AS mt, ln(mt) AS y,
           regr_slope(y, year) OVER series AS slope,
           avg(year) OVER series AS mean_year,
           avg(y) OVER series AS mean_y
    FROM crop_rows
    WHERE production_t > 0 AND year >= 2005
    WINDOW series AS (PARTITION BY area_code, item_code)
), fits AS (
    SELECT area_code, item_code, slope, mean_year, mean_y,
           count(*) AS n,
           sum((y - mean_y - slope * (year - mean_year)) ^ 2) AS squared_error,
           sum((year - mean_year) ^ 2) AS sxx,
           max(year) AS latest_year,
           arg_max(mt, year) AS latest_mt
    FROM points
    GROUP BY ALL
    HAVING n >= 3
), future AS (
    SELECT *, exp(1.96 * sqrt(squared_error / (n - 2) * (1 + 1 / n + (year - mean_year) ^ 2 / sxx))) AS spread
    FROM (SELECT *, unnest(range(latest_year + 1, 2031))::INTEGER AS year FROM fits)
)
SELECT area_code, item_code, year,
       exp(mean_y + slope * (year - mean_year)) AS projected_mt,
       projected_mt / spread AS lower_mt,
       projected_mt * spread AS upper_mt,
       n,
       100 * (exp(slope) - 1) AS trend_pct_per_year,
       latest_year,
       latest_mt
FROM future
