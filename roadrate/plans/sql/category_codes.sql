WITH attributes AS (
    SELECT user_id, unnest(['gender', 'primary_use', 'make', 'model_name', 'variant_name']) AS feature,
        unnest([gender, primary_use, make, model_name, variant_name]) AS given
    FROM unique_profiles
    LEFT JOIN primary_vehicles USING (user_id)
    LEFT JOIN (SELECT DISTINCT * FROM vehicle_info) USING (vehicle_id))
SELECT user_id, feature, coalesce(given, 'unknown') AS category,
    (dense_rank() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS code
FROM attributes
QUALIFY count(DISTINCT given) OVER (PARTITION BY feature) <= 10
