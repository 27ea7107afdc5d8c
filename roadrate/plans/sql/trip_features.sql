SELECT trip_id, first(user_id ORDER BY ts, point_id) AS user_id, count(*) AS n_points,
    30 * (max(ts)::BIGINT + 1) AS duration_sec,
    avg(speed) * duration_sec / 3600 AS miles,
    avg(speed) AS mean_speed, coalesce(stddev_samp(speed), 0) AS std_speed,
    avg(accel) AS mean_accel, coalesce(stddev_samp(accel), 0) AS std_accel,
    avg(if(speed > speed_limit, 1, 0)) AS over_limit,
    avg(if(is_brake > 0, 1, 0)) AS harsh_brakes,
    avg(if(hour_of_day IN (22, 23, 0, 1, 2, 3, 4, 5), 1, 0)) AS night,
    coalesce(avg(rain), 0) AS rain
FROM usable_points
GROUP BY trip_id
