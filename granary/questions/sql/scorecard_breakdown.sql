SELECT area_code, area, score, indicator, value, z FROM country_scorecard JOIN indicator_z_scores USING (area_code)
