SELECT * FROM merged_observations
