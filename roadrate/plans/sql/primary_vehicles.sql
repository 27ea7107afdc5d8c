SELECT user_id, min(vehicle_id) AS vehicle_id FROM vehicle_assignments GROUP BY user_id
