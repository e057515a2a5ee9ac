WITH latest AS (
    SELECT area_code, feature, arg_max(value, year) AS value
    FROM feature_panel
    UNPIVOT INCLUDE NULLS (value FOR feature IN (
        cereal_yield_t_ha, n_kg_per_ha, cereal_kg_per_cap, cereal_import_dep_pct, pou_pct, obesity_pct,
        agrifood_t_per_cap, urban_share, log_gdp_cap, forest_share, cropland_share, unaffordable_pct
    ))
    GROUP BY area_code, feature
), filled AS (
    SELECT *, coalesce(value, median(value) OVER (PARTITION BY feature), 0) AS filled_value
    FROM (SELECT * FROM latest QUALIFY count(value) OVER (PARTITION BY area_code) >= 10)
)
SELECT *,
       if(min(filled_value) OVER peers = max(filled_value) OVER peers, 0,
          (filled_value - avg(filled_value) OVER peers) / stddev_pop(filled_value) OVER peers) AS z
FROM filled
WINDOW peers AS (PARTITION BY feature)
