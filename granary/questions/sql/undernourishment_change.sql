WITH rates AS (
    SELECT area_code, area, region, year, pou_pct, undernourished_m
    FROM food_security_view
    SEMI JOIN country_view USING (area_code)
    WHERE pou_pct IS NOT NULL AND year >= 2010
)
SELECT latest.*, base.pou_pct AS pou_pct_2010, latest.pou_pct - base.pou_pct AS change_pp
FROM rates AS latest
JOIN rates AS base USING (area_code)
WHERE base.year = 2010 AND latest.year = (SELECT max(year) FROM rates)
