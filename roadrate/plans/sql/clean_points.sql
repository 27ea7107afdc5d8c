SELECT * FROM capped_points WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
