WITH newest AS (
    SELECT * FROM unique_points WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, point_id DESC) <= 50)
SELECT user_id AS driver_id, (row_number() OVER (PARTITION BY user_id ORDER BY event_time, point_id) - 1)::INT AS seq,
    point_id, trip_id, ts, event_time, speed, speed_limit, accel
FROM newest
