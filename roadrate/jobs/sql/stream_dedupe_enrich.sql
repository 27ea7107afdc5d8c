SELECT point_id, user_id, trip_id, ts, event_time, speed, speed_limit, policy_id, primary_use, age
FROM timely_points LEFT JOIN unique_profiles USING (user_id)
