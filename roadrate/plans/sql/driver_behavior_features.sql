SELECT user_id, count(DISTINCT trip_id) AS n_trips,
    avg(speed) AS speed_mean, stddev_samp(speed) AS speed_std, max(speed) AS speed_max,
    avg(accel) AS accel_mean, stddev_samp(accel) AS accel_std,
    count(*) FILTER (speed > speed_limit) AS speed_over_limit_sum,
    speed_over_limit_sum / count(*) AS speed_over_limit_mean, speed_over_limit_sum / n_trips AS speed_over_limit_rate,
    count(*) FILTER (speed > 1.25 * speed_limit) AS excessive_speed_sum,
    excessive_speed_sum / count(*) AS excessive_speed_mean, excessive_speed_sum / n_trips AS excessive_speed_rate,
    count(*) FILTER (accel > 2.5) AS hard_accel_sum,
    hard_accel_sum / count(*) AS hard_accel_mean, hard_accel_sum / n_trips AS hard_accel_rate,
    count(*) FILTER (accel < -3) AS hard_brake_sum,
    hard_brake_sum / count(*) AS hard_brake_mean, hard_brake_sum / n_trips AS hard_brake_rate,
    avg(if(hour_of_day >= 22 OR hour_of_day BETWEEN 0 AND 5, 1, 0)) AS night_driving_mean,
    avg(if(hour_of_day IN (7, 8, 9, 17, 18, 19), 1, 0)) AS rush_hour_mean,
    avg(if(rain > 0, 1, 0)) AS bad_weather_mean,
    (speed_over_limit_sum + excessive_speed_sum + hard_accel_sum + hard_brake_sum) / n_trips AS events_per_trip
FROM clean_points
GROUP BY user_id
