SELECT user_id AS driver_id, count(*) AS n_rows, count(DISTINCT trip_id) AS n_trips,
    avg(speed) AS mean_speed, max(speed) AS max_speed, var_samp(speed) AS speed_var,
    avg(if(speed > speed_limit, 1, 0)) AS pct_over_limit,
    avg(if(speed > 1.2 * speed_limit, 1, 0)) AS pct_excess_speed,
    avg(if(accel > 2.5, 1, 0)) AS hard_accel_rate,
    avg(if(accel < -3, 1, 0)) AS hard_brake_rate,
    avg(if(is_brake > 0, 1, 0)) AS brake_frequency,
    avg(if(hour_of_day >= 22 OR hour_of_day BETWEEN 0 AND 5, 1, 0)) AS night_frac,
    avg(if(hour_of_day IN (7, 8, 9, 17, 18, 19), 1, 0)) AS rush_frac,
    avg(if(rain > 0, 1, 0)) AS adverse_frac,
    coalesce(sum(distance_km), 0) AS km_total,
    if(km_total > 0, 100 * n_rows * (pct_excess_speed + hard_accel_rate + hard_brake_rate) / km_total, 0)
        AS events_per_100km,
    count(DISTINCT trip_id) FILTER (claimed) / greatest(n_trips, 1) AS driver_claim_rate
FROM raw_points
LEFT JOIN (SELECT DISTINCT trip_id, true AS claimed FROM trip_labels WHERE claim > 0) USING (trip_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
