SELECT driver_id, score_id, risk_probability, risk_score,
    CASE WHEN risk_probability <= -1 THEN NULL WHEN risk_probability <= 0.2 THEN 'Low'
        WHEN risk_probability <= 0.5 THEN 'Medium' WHEN risk_probability <= 0.8 THEN 'High'
        WHEN risk_probability <= 1.1 THEN 'Very High' END AS risk_category
FROM completed_scores
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY scored_at DESC, score_id DESC) = 1
