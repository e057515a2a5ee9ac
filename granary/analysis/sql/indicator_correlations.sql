WITH cells AS (
    UNPIVOT (SELECT * FROM indicator_panel WHERE area_code IN (SELECT area_code FROM dim_area WHERE is_aggregate = 0))
    ON COLUMNS(* EXCLUDE (area_code, year)) INTO NAME indicator VALUE value
), pairs AS (
    SELECT year, a.indicator AS indicator_x, b.indicator AS indicator_y, a.value AS x, b.value AS y,
           ln(if(x > 0 AND y > 0, x, NULL)) AS log_x, ln(if(x > 0 AND y > 0, y, NULL)) AS log_y
    FROM cells AS a
    JOIN cells AS b USING (area_code, year)
    WHERE a.indicator < b.indicator
)
SELECT year, indicator_x, indicator_y, count(*) AS n,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r,
       count(log_x) AS n_positive,
       if(n_positive >= 3 AND min(log_x) < max(log_x) AND min(log_y) < max(log_y), corr(log_x, log_y), NULL) AS log_r
FROM pairs
GROUP BY year, indicator_x, indicator_y
HAVING n >= 3
