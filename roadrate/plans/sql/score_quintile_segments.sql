WITH priced AS (
    SELECT * FROM trip_rating_input JOIN usage_pricing_run USING (trip_id) JOIN trip_quintiles USING (trip_id))
SELECT ['Very High', 'High', 'Medium', 'Low', 'Very Low'][quintile] AS risk_segment, count(*) AS n_trips,
    avg(risk_score_trip) AS mean_score, avg(calibrated_premium) AS mean_premium, avg(claim_loss) AS mean_loss,
    avg(claim) AS claim_rate,
    (SELECT nullif(corr(risk_score_trip, calibrated_premium), 'nan') FROM priced) AS score_premium_corr
FROM priced
GROUP BY quintile
