SELECT driver_id, age_category, experience_level, vehicle_age_category, behavioral_factor, traditional_factor,
    combined_factor, 480 * behavioral_factor AS behavioral_component, 720 * traditional_factor AS traditional_component
FROM quoted_drivers
