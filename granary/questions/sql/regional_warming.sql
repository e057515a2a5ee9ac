WITH warming AS (
    SELECT area_code, region, year, temp_change_c, max(year) OVER () - year AS age
    FROM world_and_continents
    JOIN temperature_view USING (area_code)
    WHERE temp_change_c IS NOT NULL
)
SELECT * EXCLUDE (age),
       if(count(*) OVER last_five >= 3, avg(temp_change_c) OVER last_five, NULL) AS rolling5,
       avg(temp_change_c) FILTER (age < 5) OVER (PARTITION BY area_code) AS recent_mean_c
FROM warming
WINDOW last_five AS (PARTITION BY area_code ORDER BY year ROWS 4 PRECEDING)
