SELECT trip_id,
    least(greatest(1200::DOUBLE
        * (1 + 0.4 * (CASE WHEN risk_score_trip <= 20 THEN 1.5 WHEN risk_score_trip <= 40 THEN 1.2
            WHEN risk_score_trip <= 60 THEN 1 WHEN risk_score_trip <= 80 THEN 0.85 ELSE 0.75 END - 1))
        * (1 + 0.25 * (CASE WHEN yearly <= 5000 THEN 0.85 WHEN yearly <= 10000 THEN 0.95 WHEN yearly <= 15000 THEN 1
            WHEN yearly <= 20000 THEN 1.1 WHEN yearly <= 25000 THEN 1.25 ELSE 1.5 END - 1
            + CASE WHEN duration_sec > 3600 THEN 0.05 WHEN duration_sec < 900 THEN -0.03 ELSE 0 END))
        * (1 + 0.2 * (0.015 * least(over_limit * n_points, 10) + 0.02 * least(harsh_brakes * n_points, 5)
            + if(night > 0.2, 0.05, 0) - if(rain < 0.1, 0.05, 0)))
        * driver_factor
        * (1 + 0.1 * (CASE WHEN vehicle_age >= 20 THEN 1 WHEN vehicle_age >= 12 THEN 1.25 WHEN vehicle_age >= 7 THEN 1.1
            WHEN vehicle_age >= 3 THEN 1 WHEN vehicle_age >= 0 THEN 0.9 ELSE 1 END - 1)
            - 0.02 * greatest(coalesce(safety_score, 0) - 5, 0))
        * (1 + if(crime_index > 70, 0.0075, 0) + if(accident_index > 130, 0.01, 0)
            + if(repair_cost_index > 1.2, 0.003, 0))
        * 0.95 * 1.03 * 1.05, 720), 2400) AS rule_premium,
    100 * (rule_premium - 1200) / 1200 AS change_pct
FROM (SELECT *, miles * 365 / 30 AS yearly FROM trip_rating_input) JOIN trip_policy_factors USING (trip_id)
