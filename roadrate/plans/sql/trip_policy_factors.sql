SELECT trip_id,
    (1 + 0.15 * (
        CASE WHEN age >= 65 THEN 1.15 WHEN age >= 50 THEN 1 WHEN age >= 35 THEN 0.95 WHEN age >= 25 THEN 1.1
            WHEN age >= 18 THEN 1.4 ELSE 1 END - 1
        + 0.05 * least(greatest(prior_claims_count, 0), 3) + 0.05 * least(greatest(tickets_count, 0), 2)
        + if(dui_flag = 1, 0.5, 0)))::DOUBLE AS driver_factor,
    1 + 0.1 * (
        CASE WHEN vehicle_age >= 100 THEN 1 WHEN vehicle_age >= 20 THEN 1.28 WHEN vehicle_age >= 12 THEN 1.18
            WHEN vehicle_age >= 7 THEN 1.08 WHEN vehicle_age >= 3 THEN 1 WHEN vehicle_age >= 0 THEN 0.92 ELSE 1 END - 1)
        - 0.02 * greatest(coalesce(safety_score, 0) - 5, 0) AS vehicle_factor,
    (1 + if(crime_index > 70, 0.006, 0) + if(accident_index > 130, 0.0075, 0)
        + if(repair_cost_index > 1.2, 0.0024, 0))::DOUBLE AS area_factor
FROM trip_rating_input
