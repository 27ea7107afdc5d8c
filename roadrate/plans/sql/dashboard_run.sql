WITH risks AS (
    SELECT driver_id, 'model' AS risk_source, risk_probability, risk_score, risk_category FROM current_scores
    UNION ALL
    SELECT driver_id, 'synthetic', risk_probability, risk_score, risk_category
    FROM synthetic_risk_rank ANTI JOIN current_scores USING (driver_id))
SELECT driver_id, driver_name, gender, vehicle_id,
    (coalesce(airbags, 0) + coalesce(sensors, 0) + coalesce(safety_features_count, 0))::BIGINT AS safety_score,
    n_trips, km_total, pct_excess_speed, night_frac, adverse_frac, hard_accel_rate + hard_brake_rate AS hard_event_rate,
    driver_claim_rate, risk_source, risk_probability, risk_score, risk_category,
    round(600 * (1 + least(greatest(
        0.8 * risk_probability + 0.4 * pct_excess_speed + 0.2 * night_frac + 0.2 * adverse_frac, 0), 0.5)), 2)
        AS predicted_premium
FROM dashboard_driver_metrics
JOIN risks USING (driver_id)
LEFT JOIN unique_profiles person ON person.user_id = driver_id
LEFT JOIN primary_vehicles car ON car.user_id = driver_id
LEFT JOIN (SELECT DISTINCT * FROM vehicle_info) USING (vehicle_id)
