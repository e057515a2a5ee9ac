SELECT region, year,
       count(*) AS n,
       sum(population_m) AS population_m,
       sum(agrifood_t_per_cap * population_m) / sum(population_m) AS weighted_t_per_cap,
       median(agrifood_t_per_cap) AS median_t_per_cap
FROM country_emission_rates
GROUP BY region, year
