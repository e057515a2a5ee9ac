WITH decisions AS (
    SELECT domain, count(row_id) AS n_release,
           count(*) FILTER (
               value NOT BETWEEN 0 AND 100 AND domain IN ('FS', 'CAHD') AND element_code = 6121
               AND item_code IN ('210041', '210091', '210091F', '210091M', '210401', '21025', '21041', '21042', '21043',
                                 '21047', '21048', '7005')
           ) AS n_failures,
           CASE WHEN n_release = 0 THEN 'absent' WHEN n_failures > 0 THEN 'held' ELSE 'accepted' END AS decision
    FROM domain_specs
    LEFT JOIN normalize_observations USING (domain)
    GROUP BY domain
), accepted AS (
    SELECT * FROM surviving_rows WHERE domain IN (SELECT domain FROM decisions WHERE decision = 'accepted')
), labels AS (
    SELECT area_code, nullif(trim(replace(m49_code, '''', ''), ' '), '') AS bare,
           repeat('0', 3 - length(bare)) || bare AS code
    FROM accepted
    ANTI JOIN dim_area USING (area_code)
    QUALIFY row_number() OVER (PARTITION BY area_code ORDER BY load_order, row_id) = 1
), places AS (
    SELECT region, nullif(trim(replace(m49_code, '''', ''), ' '), '') AS bare,
           repeat('0', 3 - length(bare)) || bare AS code
    FROM geo_lookup
    QUALIFY line_no = min(line_no) OVER (PARTITION BY code)
), areas AS (
    SELECT area_code, is_aggregate = 0 AND region IS NOT NULL AS is_country FROM dim_area
    UNION ALL
    SELECT area_code, area_code NOT BETWEEN 5000 AND 9999 AND area_code NOT IN (351, 420) AND trim(region, ' ') <> ''
    FROM labels
    LEFT JOIN places USING (code)
), items AS (
    SELECT domain, item_code FROM dim_item UNION SELECT domain, item_code FROM accepted
), facts AS (
    SELECT domain, area_code, item_code, coalesce(new.value, old.value) AS value
    FROM observation AS old
    FULL JOIN accepted AS new USING (domain, area_code, item_code, element_code, year)
)
SELECT decisions.domain, decision, n_release, n_failures,
       count(value) AS n_facts,
       coalesce(sum(abs(value)), 0) AS abs_value_sum,
       (SELECT count(*) FROM items AS own WHERE own.domain = decisions.domain) AS n_items,
       count(DISTINCT facts.area_code) FILTER (is_country) AS n_countries,
       count(value) FILTER (areas.area_code IS NULL OR items.item_code IS NULL) AS n_orphans
FROM decisions
LEFT JOIN facts ON facts.domain = decisions.domain
LEFT JOIN areas ON areas.area_code = facts.area_code
LEFT JOIN items ON items.domain = facts.domain AND items.item_code = facts.item_code
GROUP BY decisions.domain, decision, n_release, n_failures
