SELECT driver_id, driver_name, gender, risk_probability, risk_score, risk_category, n_trips
FROM current_scores
LEFT JOIN unique_profiles ON user_id = driver_id
LEFT JOIN (SELECT user_id AS driver_id, count(DISTINCT trip_id) AS n_trips FROM raw_points GROUP BY ALL)
    USING (driver_id)
