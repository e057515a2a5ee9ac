SELECT area_code, area, region, year, cohd_ppp_per_day, unaffordable_pct, unaffordable_m
FROM healthy_diet_view
JOIN country_view USING (area_code)
QUALIFY year = max(year) OVER () AND unaffordable_pct IS NOT NULL
