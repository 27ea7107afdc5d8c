SELECT trip_id,
    least(greatest(100 - 40 * over_limit - 35 * harsh_brakes - 15 * night - 10 * least(greatest(rain, 0), 1)
        + 8 * least(greatest((coalesce(total_safety_features, 5) - 5) / 5, -1), 1), 0), 100) AS proxy_score,
    (0.08 + 0.6 * over_limit + 0.5 * harsh_brakes) * (1500 + 2500 * over_limit + 2000 * harsh_brakes) AS proxy_loss
FROM trip_features LEFT JOIN primary_vehicles USING (user_id) LEFT JOIN clean_vehicle_info USING (vehicle_id)
