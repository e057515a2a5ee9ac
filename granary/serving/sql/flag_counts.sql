WITH facts AS (SELECT domain, coalesce(flag, '') AS flag FROM observation)
SELECT domain, flag, coalesce(description, 'unspecified') AS description, count(*) AS n
FROM facts
LEFT JOIN flag_dimension USING (domain, flag)
GROUP BY ALL
