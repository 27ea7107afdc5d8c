SELECT * FROM unique_points WHERE user_id IS NOT NULL AND trip_id IS NOT NULL AND speed >= 0
