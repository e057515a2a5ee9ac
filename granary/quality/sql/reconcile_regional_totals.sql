WITH amounts AS (
    SELECT area_code, domain, item_code, element_code, year, value
    FROM observation
    WHERE (domain = 'QCL' AND element_code IN (5510, 5312, 5111, 5112))
       OR (domain = 'OA' AND element_code IN (511, 551, 561))
       OR (domain, element_code) IN (('RL', 5110), ('RFN', 5157), ('GT', 723113))
), memberships AS (
    SELECT area_code, parent::BIGINT AS parent
    FROM dim_area
    JOIN (VALUES (5000, NULL), (5100, 'Africa'), (5200, 'Americas'), (5300, 'Asia'), (5400, 'Europe'),
                 (5500, 'Oceania')) AS parents(parent, continent) ON continent IS NULL OR continent = region
    WHERE is_aggregate = 0 AND region IS NOT NULL
), sums AS (
    SELECT parent AS area_code, domain, item_code, element_code, year, count(*) AS n, sum(value) AS country_sum
    FROM amounts
    JOIN memberships USING (area_code)
    GROUP BY parent, domain, item_code, element_code, year
)
SELECT area_code, domain, item_code, element_code, year, coalesce(n, 0) AS n_countries, country_sum,
       value AS stored_value, 100 * country_sum / nullif(value, 0) AS coverage_pct,
       coalesce(value, country_sum) AS total
FROM sums
FULL JOIN (SELECT * FROM amounts WHERE area_code IN (5000, 5100, 5200, 5300, 5400, 5500))
    USING (area_code, domain, item_code, element_code, year)
