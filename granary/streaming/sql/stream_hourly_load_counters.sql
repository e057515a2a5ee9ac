SELECT domain, date_trunc('hour', sent_at) AS hour_start,
       count(*) AS rows_raw,
       count(*) FILTER (outcome = 'usable') AS rows_usable,
       count(*) FILTER (outcome = 'filter') AS rows_dropped_filter,
       count(*) FILTER (outcome = 'missing') AS rows_dropped_missing,
       count(*) FILTER (outcome = 'invalid') AS rows_dropped_invalid
FROM judged_rows
GROUP BY ALL
