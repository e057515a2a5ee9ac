WITH labels AS (
    SELECT area_code, area,
           nullif(trim(replace(m49_code, '''', ''), ' '), '') AS bare,
           repeat('0', 3 - length(bare)) || bare AS code,
           area_code BETWEEN 5000 AND 9999 OR area_code IN (351, 420) AS adds_up
    FROM surviving_rows
    QUALIFY row_number() OVER (PARTITION BY area_code ORDER BY load_order, row_id) = 1
), places AS (
    SELECT * EXCLUDE (area),
           nullif(trim(replace(m49_code, '''', ''), ' '), '') AS bare,
           repeat('0', 3 - length(bare)) || bare AS code
    FROM geo_lookup
    QUALIFY line_no = min(line_no) OVER (PARTITION BY code)
)
SELECT area_code, code AS m49_code, area, adds_up::INTEGER AS is_aggregate,
       CASE WHEN area_code = 214 THEN 'TWN' WHEN NOT adds_up AND trim(iso3, ' ') <> '' THEN iso3 END AS iso3,
       CASE WHEN area_code = 214 THEN 'Asia' WHEN NOT adds_up AND trim(region, ' ') <> '' THEN region END AS region,
       CASE WHEN area_code = 214 THEN 'Eastern Asia'
            WHEN NOT adds_up AND trim(subregion, ' ') <> '' THEN subregion END AS subregion,
       CASE WHEN NOT adds_up AND trim(intermediate_region, ' ') <> '' THEN intermediate_region END
           AS intermediate_region,
       coalesce(trim(ldc, ' ') <> '', false)::INTEGER AS is_ldc,
       coalesce(trim(lldc, ' ') <> '', false)::INTEGER AS is_lldc,
       coalesce(trim(sids, ' ') <> '', false)::INTEGER AS is_sids
FROM labels
LEFT JOIN places USING (code)
