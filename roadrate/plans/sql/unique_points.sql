SELECT DISTINCT * FROM raw_points
