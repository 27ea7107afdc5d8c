SELECT user_id, count(*) AS n_points, count(DISTINCT trip_id) AS n_trips,
    avg(speed) AS speed_mean, stddev_samp(speed) AS speed_std, max(speed) AS speed_max,
    avg(if(speed > speed_limit, 1, 0)) AS over_limit_share,
    avg(if(speed > 1.25 * speed_limit, 1, 0)) AS excess_share,
    avg(if(accel > 2.5, 1, 0)) AS hard_accel_share, avg(if(accel < -3, 1, 0)) AS hard_brake_share,
    avg(if(hour_of_day >= 22 OR hour_of_day BETWEEN 0 AND 5, 1, 0)) AS night_share,
    max(event_time) AS last_event_time
FROM usable_points
GROUP BY user_id
