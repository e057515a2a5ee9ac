WITH memberships(band, inside, outcome) AS (
    SELECT unnest(['income_high', 'income_low']), unnest([gdp_cap_ppp > 30000, gdp_cap_ppp < 3000]), pou_pct
    FROM income_and_hunger
    WHERE least(gdp_cap_ppp, pou_pct) > 0
    UNION ALL
    SELECT unnest(['nitrogen_high', 'nitrogen_mid']), unnest([n_kg_per_ha > 150, n_kg_per_ha BETWEEN 50 AND 150]),
           cereal_yield_t_ha
    FROM nitrogen_and_yield
    UNION ALL
    SELECT unnest(['irrigation_low', 'irrigation_high']), unnest([irrigation_share_pct < 5, irrigation_share_pct > 40]),
           cereal_yield_t_ha
    FROM irrigation_and_yield
), names(band) AS (
    VALUES ('income_high'), ('income_low'), ('nitrogen_high'), ('nitrogen_mid'), ('irrigation_low'), ('irrigation_high')
)
SELECT band,
       count(*) FILTER (inside) AS n,
       n / nullif(count(memberships.band), 0) AS share,
       avg(outcome) FILTER (inside) AS mean_value,
       median(outcome) FILTER (inside) AS median_value,
       max(outcome) FILTER (inside) AS max_value
FROM names
LEFT JOIN memberships USING (band)
GROUP BY band
