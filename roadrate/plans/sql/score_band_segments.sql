SELECT CASE WHEN risk_score_trip <= 20 THEN 'Very High' WHEN risk_score_trip <= 40 THEN 'High'
        WHEN risk_score_trip <= 60 THEN 'Medium' WHEN risk_score_trip <= 80 THEN 'Low' ELSE 'Very Low' END
        AS risk_segment,
    count(*) AS n_trips, avg(risk_score_trip) AS mean_score, avg(rule_premium) AS mean_premium,
    avg(claim) AS claim_rate, avg(claim_loss) AS mean_loss, mean_loss / mean_premium AS loss_ratio
FROM trip_rating_input JOIN legacy_usage_pricing_run USING (trip_id)
GROUP BY risk_segment
