SELECT domain,
       count(*) AS n_facts,
       count(DISTINCT area_code) AS n_areas,
       count(DISTINCT item_code) AS n_items,
       min(year) AS first_year,
       max(year) AS last_year,
       sum(abs(value)) AS abs_value_sum
FROM observation
GROUP BY domain
