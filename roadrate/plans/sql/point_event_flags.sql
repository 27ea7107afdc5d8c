SELECT point_id,
    if(speed > speed_limit, 1, 0) AS speed_over_limit,
    if(speed > 1.25 * speed_limit, 1, 0) AS excessive_speed,
    if(accel > 2.5, 1, 0) AS hard_accel,
    if(accel < -3, 1, 0) AS hard_brake,
    if(is_brake > 0, 1, 0) AS brake_flag,
    if(hour_of_day >= 22 OR hour_of_day BETWEEN 0 AND 5, 1, 0) AS night_driving,
    if(hour_of_day IN (7, 8, 9, 17, 18, 19), 1, 0) AS rush_hour,
    if(rain > 0, 1, 0) AS bad_weather
FROM unique_points
