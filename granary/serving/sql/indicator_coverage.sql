-- The extra row of nulls gives every indicator its result row even when no country has any value.
WITH country_rows AS (
    SELECT indicator_panel.* FROM indicator_panel JOIN dim_area USING (area_code) WHERE is_aggregate = 0
    UNION ALL BY NAME
    SELECT NULL::INTEGER AS year
), cells AS (
    SELECT indicator, area_code, if(value IS NULL, NULL, year) AS seen
    FROM country_rows
    UNPIVOT INCLUDE NULLS (value FOR indicator IN (COLUMNS(* EXCLUDE (area_code, year))))
)
SELECT indicator,
       count(seen) AS n_values,
       count(DISTINCT area_code) FILTER (seen IS NOT NULL) AS n_countries,
       min(seen) AS first_year,
       max(seen) AS latest_year,
       count(*) FILTER (is_latest) AS n_countries_latest
FROM (SELECT *, seen = max(seen) OVER (PARTITION BY indicator) AS is_latest FROM cells)
GROUP BY indicator
