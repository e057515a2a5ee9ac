SELECT domain, area_code,
       count(*) AS n_facts,
       count(*) FILTER (old.value IS NULL) AS n_inserted,
       count(old.value + new.value) AS n_replaced,
       count(*) FILTER (new.value IS NULL) AS n_kept,
       sum(abs(coalesce(new.value, old.value))) AS abs_value_sum,
       max(year) AS last_year
FROM observation AS old
FULL JOIN normalize_observations AS new USING (domain, area_code, item_code, element_code, year)
GROUP BY domain, area_code
