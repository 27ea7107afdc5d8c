-- The rate book applied to scored drivers (with a driver_id) and to quote requests (with a request_id).
SELECT *,
    CASE WHEN age <= 20 THEN '16-20' WHEN age <= 25 THEN '21-25' WHEN age <= 35 THEN '26-35'
        WHEN age <= 50 THEN '36-50' WHEN age <= 65 THEN '51-65' ELSE '66+' END AS age_category,
    CASE WHEN years_licensed < 3 THEN 'new' WHEN years_licensed < 10 THEN 'intermediate' ELSE 'experienced' END
        AS experience_level,
    CASE WHEN vehicle_year >= 2023 THEN '0-2' WHEN vehicle_year >= 2020 THEN '3-5' WHEN vehicle_year >= 2015 THEN '6-10'
        WHEN vehicle_year >= 2010 THEN '11-15' ELSE '16+' END AS vehicle_age_category,
    0.7 + 0.008 * least(greatest(risk_score, 0), 100) AS behavioral_factor,
    MAP {'16-20': 1.75, '21-25': 1.35, '26-35': 1, '36-50': 0.9, '51-65': 0.85, '66+': 1.1}[age_category]::DOUBLE
        * MAP {'new': 1.25, 'intermediate': 1, 'experienced': 0.95}[experience_level]
        * MAP {'0-2': 1.2, '3-5': 1.1, '6-10': 1, '11-15': 0.95, '16+': 0.9}[vehicle_age_category]
        * if(prior_claims > 0, 1 + 0.15 * prior_claims::DOUBLE, 1)
        * CASE coverage_level WHEN 'liability_only' THEN 0.75 WHEN 'comprehensive' THEN 1.25 ELSE 1 END
        * if(dui_flag, 1.5, 1) AS traditional_factor,
    0.4 * behavioral_factor + 0.6 * traditional_factor AS combined_factor,
    least(greatest(1200 * combined_factor
        * CASE WHEN annual_mileage > 25000 THEN 1.15 WHEN annual_mileage < 5000 THEN 0.95 ELSE 1 END
        * if(num_vehicles > 1, 0.95, 1) * if(good_student AND age < 25, 0.9, 1), 600), 3500) AS premium,
    round(premium::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS annual_premium,
    round((premium / 12)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS monthly_premium,
    CASE WHEN risk_score < 25 AND round(premium / 1200, 9) < 0.9 THEN 'Preferred Plus'
        WHEN risk_score < 50 AND round(premium / 1200, 9) < 1.1 THEN 'Preferred'
        WHEN risk_score < 75 AND round(premium / 1200, 9) < 1.3 THEN 'Standard'
        ELSE 'Non-Standard' END AS pricing_tier
FROM (SELECT * FROM pricing_input UNION ALL BY NAME SELECT * FROM request_facts)
