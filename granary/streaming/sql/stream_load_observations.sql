SELECT * FROM normalize_observations
