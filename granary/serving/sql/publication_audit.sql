WITH records AS (
    SELECT DISTINCT record_id, payload_id, block,
           CASE WHEN json_valid(record_json) AND ltrim(record_json, e' \t\r\n') LIKE '{%'
                THEN record_json::JSON END AS body
    FROM publication_drafts
), checked AS (
    SELECT * FROM records JOIN publish_allowlist USING (block) WHERE allowed_fields IS NOT NULL
), offences(payload_id, block, violation, field, record_id) AS (
    SELECT payload_id, block, 'unlisted_block', '', record_id FROM records ANTI JOIN publish_allowlist USING (block)
    UNION ALL
    SELECT payload_id, block, 'unreadable_record', '', record_id FROM checked WHERE body IS NULL
    UNION ALL
    SELECT payload_id, block, 'unlisted_field', name, record_id
    FROM (SELECT *, unnest(json_keys(body)) AS name FROM checked)
    WHERE (list_contains(allowed_fields, name) OR starts_with(name, allowed_prefix)) IS NOT TRUE
    UNION ALL
    SELECT payload_id, block, 'not_public', '', record_id
    FROM records
    WHERE block = 'meta' AND (body ->> 'data_classification') IS DISTINCT FROM 'public'
    UNION ALL
    SELECT payload_id, 'meta', 'not_public', '', NULL
    FROM records
    GROUP BY payload_id
    HAVING NOT bool_or(block = 'meta')
)
SELECT payload_id, block, violation, field, count(DISTINCT record_id) AS n_records
FROM offences
GROUP BY ALL
