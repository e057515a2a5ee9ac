WITH repeated AS (
    SELECT 1 FROM observation GROUP BY domain, area_code, item_code, element_code, year HAVING count(*) > 1
), counts(invariant, observed) AS (
    SELECT 'duplicate_keys', count(*) FROM repeated
    UNION ALL
    SELECT 'null_required', count(*)
    FROM observation
    WHERE domain || area_code || item_code || element_code || year || year_label || value IS NULL
    UNION ALL
    SELECT 'unconfigured_domains', count(DISTINCT domain) FROM observation ANTI JOIN domain_specs USING (domain)
    UNION ALL
    SELECT 'empty_domains', count(*) FROM domain_specs ANTI JOIN observation USING (domain)
    UNION ALL
    SELECT 'aggregates_among_countries', count(*)
    FROM country_view
    WHERE area_code IN (351, 420) OR area_code BETWEEN 5000 AND 9999
)
SELECT invariant, observed::DOUBLE AS observed, observed = 0 AS holds FROM counts
UNION ALL
SELECT 'world_cereal_output', arg_max(production_t, year) AS tonnes, coalesce(tonnes BETWEEN 2.5e9 AND 4e9, false)
FROM cereal_rows
WHERE area_code = 5000
