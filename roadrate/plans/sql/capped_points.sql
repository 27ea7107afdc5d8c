-- Usable points with spikes capped, wherever they are.
WITH caps AS (
    SELECT quantile_cont(speed, 0.99) AS fastest, quantile_cont(accel, 0.01) AS low, quantile_cont(accel, 0.99) AS high
    FROM usable_points)
SELECT point_id, user_id, trip_id, ts, least(speed, fastest) AS speed,
    CASE WHEN accel < low THEN low WHEN accel > high THEN high ELSE accel END AS accel,
    speed_limit, is_brake, lat, lon, hour_of_day, rain
FROM usable_points, caps
