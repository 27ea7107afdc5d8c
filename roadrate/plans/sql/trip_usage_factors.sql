SELECT trip_id, 1 + 0.4 * ([1.5, 1.2, 1, 0.85, 0.75][quintile]::DOUBLE - 1) AS risk_factor,
    (1 + 0.25 * (
        CASE WHEN yearly <= 5000 THEN 0.88 WHEN yearly <= 10000 THEN 0.96 WHEN yearly <= 15000 THEN 1
            WHEN yearly <= 20000 THEN 1.08 WHEN yearly <= 30000 THEN 1.18 ELSE 1.35 END - 1
        + CASE WHEN duration_sec > 3600 THEN 0.05 WHEN duration_sec < 900 THEN -0.03 ELSE 0 END))::DOUBLE
        AS usage_factor,
    1 + 0.2 * (0.18 * over_limit + 0.12 * harsh_brakes + if(night > 0.2, 0.05, 0) - if(rain < 0.1, 0.03, 0))
        AS behavior_factor
FROM (SELECT *, miles * 365 / 30 AS yearly FROM trip_features) JOIN trip_quintiles USING (trip_id)
