WITH surroundings AS (
    SELECT trip_id, round(avg(crime_index), 9) AS crime_index, round(avg(accident_index), 9) AS accident_index,
        round(avg(repair_cost_index), 9) AS repair_cost_index
    FROM usable_points JOIN cell_risk ON cell_lat = floor(100 * lat + 0.5) AND cell_lon = floor(100 * lon + 0.5)
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    GROUP BY trip_id),
claimed AS (SELECT trip_id, 1 AS claim, sum(severity) AS claim_loss FROM unique_labels WHERE claim > 0 GROUP BY trip_id)
SELECT trip_id, user_id, vehicle_id, trip.* EXCLUDE (trip_id, user_id),
    age, prior_claims_count, tickets_count, dui_flag, vehicle_age, total_safety_features AS safety_score,
    crime_index, accident_index, repair_cost_index, coalesce(risk_score_trip, 50) AS risk_score_trip,
    coalesce(expected_loss, median(expected_loss) OVER ()) AS expected_loss,
    coalesce(claim, 0) AS claim, coalesce(claim_loss, 0) AS claim_loss
FROM trip_features trip
LEFT JOIN clean_driver_profile USING (user_id)
LEFT JOIN primary_vehicles USING (user_id)
LEFT JOIN clean_vehicle_info USING (vehicle_id)
LEFT JOIN surroundings USING (trip_id)
LEFT JOIN unique_trip_scores USING (trip_id)
LEFT JOIN (SELECT trip_id, expected_loss FROM trip_pricing_run) USING (trip_id)
LEFT JOIN claimed USING (trip_id)
