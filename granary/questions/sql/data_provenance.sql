WITH counts AS (
    SELECT domain,
           CASE flag
               WHEN 'A' THEN 'Official' WHEN 'E' THEN 'Estimated' WHEN 'I' THEN 'Imputed'
               WHEN 'X' THEN 'External source' WHEN 'F' THEN 'Forecast' WHEN 'B' THEN 'Time-series break'
               WHEN 'P' THEN 'Provisional' ELSE 'Other / unspecified'
           END AS flag_group,
           count(*) AS n
    FROM observation
    GROUP BY ALL
)
SELECT *, 100 * n / sum(n) OVER (PARTITION BY domain) AS share
FROM counts
