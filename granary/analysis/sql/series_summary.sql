WITH facts AS (
    SELECT *, coalesce(flag, '') AS origin,
           count(*) OVER (PARTITION BY domain, area_code, item_code, element_code, coalesce(flag, '')) AS origin_n
    FROM observation
)
SELECT domain, area_code, item_code, element_code,
       count(*) AS n,
       avg(value) AS mean_value,
       stddev_samp(value) AS sd_value,
       min(year) AS first_year,
       arg_min(value, year) AS first_value,
       max(year) AS last_year,
       arg_max(value, year) AS last_value,
       100 * (last_value / nullif(first_value, 0) - 1) AS growth_pct,
       CASE WHEN least(first_value, last_value) > 0 AND n > 1
            THEN 100 * ((last_value / first_value) ^ (1 / (last_year - first_year)) - 1) END AS cagr_pct,
       first(year ORDER BY value DESC, year) AS peak_year,
       first(year ORDER BY value, year) AS trough_year,
       first(origin ORDER BY origin_n DESC, origin) AS usual_flag
FROM facts
GROUP BY domain, area_code, item_code, element_code
