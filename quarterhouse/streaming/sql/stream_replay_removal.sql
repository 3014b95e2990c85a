SELECT DISTINCT * FROM raw_observations
