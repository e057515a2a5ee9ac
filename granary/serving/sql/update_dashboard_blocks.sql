WITH exports AS (
    SELECT payload_id, block, count(DISTINCT record_id) AS n_records,
           CASE WHEN payload_id NOT IN (SELECT payload_id FROM publication_audit) THEN payload_id END AS accepted_id
    FROM publication_drafts
    GROUP BY payload_id, block
)
SELECT payload_id, block, n_records,
       CASE WHEN accepted_id IS NULL THEN 'refused'
            WHEN accepted_id = max(accepted_id) OVER (PARTITION BY block) THEN 'live'
            ELSE 'superseded' END AS status,
       max(accepted_id) OVER so_far AS shown_payload_id,
       coalesce(arg_max(n_records, accepted_id) OVER so_far, 0) AS n_shown
FROM exports
WINDOW so_far AS (PARTITION BY block ORDER BY payload_id)
