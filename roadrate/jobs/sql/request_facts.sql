-- Each request's declared facts, and the score that was valid when it was made.
SELECT request_id, score_id, coalesce(risk_score, 50) AS risk_score, coalesce(applicant.age, 35) AS age,
    coalesce(applicant.years_licensed, 10) AS years_licensed, coalesce(applicant.vehicle_year, 2015) AS vehicle_year,
    coalesce(applicant.coverage_level, 'standard') AS coverage_level,
    coalesce(applicant.prior_claims, 0) AS prior_claims, coalesce(applicant.dui_flag, false) AS dui_flag,
    coalesce(applicant.annual_mileage, 12000) AS annual_mileage, coalesce(applicant.num_vehicles, 1) AS num_vehicles,
    coalesce(applicant.good_student, false) AS good_student
FROM quote_requests LEFT JOIN completed_scores ON driver_id = user_id AND scored_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY scored_at DESC, score_id DESC) = 1
