SELECT user_id, to_timestamp((floor(epoch(event_time) / 86400) - days_back) * 86400) AS window_start,
    count(*) AS n_points,
    avg(if(speed > 1.25 * speed_limit, 1, 0)) AS excess_share,
    avg(if(accel > 2.5 OR accel < -3, 1, 0)) AS hard_event_share,
    avg(if(hour_of_day >= 22 OR hour_of_day BETWEEN 0 AND 5, 1, 0)) AS night_share,
    avg(if(rain > 0, 1, 0)) AS adverse_share
FROM timely_points, range(7) week(days_back)
GROUP BY ALL
