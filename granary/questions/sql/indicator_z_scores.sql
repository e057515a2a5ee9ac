WITH cells AS (
    SELECT area_code, indicator, value
    FROM latest_country_indicators
    UNPIVOT (value FOR indicator IN (
        pou_pct, stunting_pct, cereal_import_dep_pct, unaffordable_pct, agrifood_t_per_cap, obesity_pct,
        cereal_yield_t_ha, des_adequacy_pct
    ))
), moments AS (
    SELECT indicator, avg(value) AS mean, stddev_samp(value) AS sd,
           if(indicator IN ('cereal_yield_t_ha', 'des_adequacy_pct'), 1, -1) AS direction
    FROM cells
    GROUP BY indicator
    HAVING count(DISTINCT value) > 1
)
SELECT area_code, indicator, value, greatest(-3, least(3, direction * (value - mean) / sd)) AS z
FROM cells
JOIN moments USING (indicator)
