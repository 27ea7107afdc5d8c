SELECT driver_id, risk_score, vehicle_id, coalesce(age, 35) AS age, coalesce(years_licensed, 10) AS years_licensed,
    coalesce(vehicle_year, 2015) AS vehicle_year, coalesce(coverage_level, 'standard') AS coverage_level,
    coalesce(prior_claims_count, 0) AS prior_claims, coalesce(dui_flag <> 0, false) AS dui_flag,
    coalesce(annual_mileage_declared, 12000) AS annual_mileage, coalesce(num_vehicles, 1) AS num_vehicles,
    coalesce(good_student, false) AS good_student
FROM current_scores
LEFT JOIN unique_profiles person ON person.user_id = driver_id
LEFT JOIN primary_vehicles car ON car.user_id = driver_id
LEFT JOIN (SELECT DISTINCT * FROM vehicle_info) USING (vehicle_id)
