WITH trimmed AS (
    SELECT sent.* REPLACE (
               trim(area_code, ' ') AS area_code,
               trim(if(item_col = 'Months', sent.months_code, item_code), ' ') AS item_code,
               if(item_col = 'Months', months, item) AS item,
               trim(element_code, ' ') AS element_code,
               trim(value, ' ') AS value,
               coalesce(trim(flag, ' '), '') AS flag
           ),
           trim(year_label, ' ') AS period,
           load_order,
           elements,
           (spec.source_code IS NULL OR spec.source_code = trim(sent.source_code, ' '))
               AND (spec.months_code IS NULL OR spec.months_code = trim(sent.months_code, ' ')) AS right_source
    FROM staged_rows AS sent
    JOIN domain_specs AS spec USING (domain)
), typed AS (
    SELECT * REPLACE (
               try_cast(regexp_extract(area_code, '^\d+$') AS BIGINT) AS area_code,
               try_cast(regexp_extract(element_code, '^\d+$') AS INTEGER) AS element_code,
               try_cast(regexp_extract(value, '^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$') AS DOUBLE) AS value
           ),
           try_cast(regexp_extract(period, '^\d{4}') AS INTEGER) AS opening,
           try_cast(regexp_extract(period, '\d{4}$') AS INTEGER) AS closing,
           if('-' IN period, (opening + closing) // 2, opening) AS year
    FROM trimmed
)
SELECT *,
       CASE WHEN (right_source AND year BETWEEN 1961 AND 2025 AND element_code IS NOT NULL
                  AND (len(elements) = 0 OR list_contains(elements, element_code))) IS NOT TRUE THEN 'filter'
            WHEN isfinite(value) IS NOT TRUE OR flag IN ('O', 'Q', 'L', 'M') THEN 'missing'
            WHEN area_code IS NULL OR item_code IS NULL OR item_code = '' THEN 'invalid'
            ELSE 'usable'
       END AS outcome
FROM typed
