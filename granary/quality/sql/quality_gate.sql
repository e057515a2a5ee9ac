WITH origins AS (
    SELECT domain, count(value) AS facts,
           coalesce(count_if(flag = 'A') / nullif(facts, 0), 0) AS official,
           coalesce(count_if(flag IN ('E', 'I')) / nullif(facts, 0), 0) AS estimated,
           coalesce(count_if(flag = 'X') / nullif(facts, 0), 0) AS external
    FROM domain_specs
    LEFT JOIN observation USING (domain)
    GROUP BY domain
), rules(check_name, severity, meaning) AS (
    VALUES ('orphan_area_codes', 'fail', 'facts whose area is missing from the area dimension'),
           ('orphan_item_codes', 'fail', 'facts whose item is missing from the item dimension'),
           ('negative_quantities', 'warn', 'negative values in domains that hold amounts'),
           ('prevalence_in_0_100', 'fail', 'percentages of a population outside 0 to 100')
), headline_series(domain, area_code, item_code, element_code) AS (
    VALUES ('QCL', 5000, '1717', 5510), ('OA', 5000, '3010', 511), ('GT', 5000, '6518', 723113)
), results(domain, check_name, status, observed, threshold, detail) AS (
    SELECT domain, 'domain_has_rows', if(facts = 0, 'fail', 'pass'), facts, 1, 'facts loaded' FROM origins
    UNION ALL
    SELECT domain, 'share_official_flag', 'pass', official, NULL,
           printf('estimated or imputed %.4f, external %.4f', round(estimated, 4), round(external, 4))
    FROM origins
    UNION ALL
    SELECT 'all', check_name, if(count(value) > 0, severity, 'pass'), count(value), 0, meaning
    FROM rules
    LEFT JOIN quality_violations USING (check_name)
    GROUP BY check_name, severity, meaning
    UNION ALL
    SELECT domain, format('world_series_{}_{}_latest_year', item_code, element_code),
           if(max(year) >= 2020, 'pass', 'warn'), max(year), 2020, 'last year reported'
    FROM headline_series
    LEFT JOIN observation USING (domain, area_code, item_code, element_code)
    GROUP BY domain, item_code, element_code
    UNION ALL
    SELECT 'QCL', 'cereal_yield_identity', if(avg(broken::INTEGER) >= 0.01, 'warn', 'pass'),
           coalesce(avg(broken::INTEGER), 0), 0.01,
           format('{} of {} cereal outputs differ from area times yield by more than 0.02',
                  count(*) FILTER (broken), count(*))
    FROM testable_cereal_rows
    UNION ALL
    SELECT 'all', 'countries_without_m49_region', if(count(*) >= 25, 'warn', 'pass'), count(*), 25,
           coalesce(array_to_string(min(area, 40), '; '), '')
    FROM dim_area
    WHERE is_aggregate = 0 AND region IS NULL
)
SELECT * REPLACE (round_even(observed::DOUBLE, 4) AS observed, threshold::DOUBLE AS threshold)
FROM results
