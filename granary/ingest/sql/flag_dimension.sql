SELECT domain, coalesce(trim(flag, ' '), '') AS flag, first(description ORDER BY line_no) AS description
FROM flag_legend
GROUP BY 1, 2
