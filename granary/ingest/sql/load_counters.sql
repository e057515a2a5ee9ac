SELECT domain, domain_name,
       count(outcome) AS rows_raw,
       count(survived) AS rows_loaded,
       count(*) FILTER (outcome = 'filter') AS rows_dropped_filter,
       count(*) FILTER (outcome = 'missing') AS rows_dropped_missing,
       count(*) FILTER (outcome = 'invalid') AS rows_dropped_invalid,
       count(*) FILTER (outcome = 'usable' AND survived IS NULL) AS rows_dropped_dupe
FROM domain_specs
LEFT JOIN judged_rows USING (domain)
LEFT JOIN (SELECT row_id, true AS survived FROM surviving_rows) USING (row_id)
GROUP BY ALL
