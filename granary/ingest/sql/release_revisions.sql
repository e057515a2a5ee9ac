WITH old AS (SELECT * FROM observation SEMI JOIN normalize_observations USING (domain, area_code))
SELECT domain, area_code, item_code, element_code, year,
       CASE WHEN old.value IS NULL THEN 'added'
            WHEN new.value IS NULL THEN 'withdrawn'
            WHEN old.value <> new.value THEN 'revised'
            WHEN coalesce(old.flag, '') <> new.flag THEN 'reflagged'
       END AS change,
       old.value AS old_value,
       new.value AS new_value,
       100 * (new.value - old.value) / nullif(abs(old.value), 0) AS change_pct
FROM old
FULL JOIN normalize_observations AS new USING (domain, area_code, item_code, element_code, year)
WHERE change IS NOT NULL
