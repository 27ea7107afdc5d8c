WITH filled AS (
    SELECT vehicle_id, make, model_name, variant_name,
        coalesce(vehicle_year, median(vehicle_year::DOUBLE) OVER ()) AS vehicle_year,
        coalesce(airbags, median(airbags::DOUBLE) OVER ()) AS airbags,
        coalesce(sensors, median(sensors::DOUBLE) OVER ()) AS sensors,
        coalesce(safety_features_count, median(safety_features_count::DOUBLE) OVER ()) AS safety_features_count
    FROM (SELECT DISTINCT * FROM vehicle_info))
SELECT *, 2025 - vehicle_year AS vehicle_age,
    coalesce(airbags, 0) + coalesce(sensors, 0) + coalesce(safety_features_count, 0) AS total_safety_features
FROM filled
WHERE vehicle_year BETWEEN 1990 AND 2026
