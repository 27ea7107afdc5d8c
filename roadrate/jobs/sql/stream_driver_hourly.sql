SELECT user_id, to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start, count(*) AS n_points,
    avg(speed) AS mean_speed, max(speed) AS max_speed,
    count(*) FILTER (speed > speed_limit) AS over_limit_points,
    count(*) FILTER (speed > 1.25 * speed_limit) AS excess_points,
    count(*) FILTER (accel > 2.5) AS hard_accel_points, count(*) FILTER (accel < -3) AS hard_brake_points
FROM timely_points
GROUP BY ALL
