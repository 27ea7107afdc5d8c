WITH usual AS (SELECT coalesce(avg(severity), 2500) AS cost FROM unique_labels WHERE claim = 1 AND severity > 0)
SELECT trip_id, user_id, vehicle_id, miles, p_claim,
    if(log_severity IS NULL, cost, greatest(exp(log_severity) - 1, 0)) AS expected_severity,
    p_claim * expected_severity AS expected_loss,
    CASE WHEN p_claim < 0.1 THEN 'Very Low' WHEN p_claim < 0.2 THEN 'Low' WHEN p_claim < 0.4 THEN 'Medium'
        WHEN p_claim < 0.7 THEN 'High' ELSE 'Very High' END AS tier,
    MAP {'Very Low': 0.85, 'Low': 0.95, 'Medium': 1.05, 'High': 1.2, 'Very High': 1.4}[tier]::DOUBLE
        AS premium_multiplier,
    1000 * premium_multiplier AS suggested_premium
FROM unique_trip_scores LEFT JOIN trip_features USING (trip_id) LEFT JOIN primary_vehicles USING (user_id), usual
WHERE p_claim BETWEEN 0 AND 1
