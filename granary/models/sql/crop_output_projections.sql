SELECT * FROM output_projections SEMI JOIN country_view USING (area_code)
