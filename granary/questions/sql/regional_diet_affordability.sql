SELECT * FROM world_and_continents JOIN healthy_diet_view USING (area_code)
