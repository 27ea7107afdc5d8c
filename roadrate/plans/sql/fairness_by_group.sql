WITH members AS (
    SELECT unnest(['gender', 'age_category']) AS audited_by,
        unnest([coalesce(gender, 'unknown'), if(person.age IS NULL, 'unknown', age_category)]) AS group_name,
        risk_score, premium, if(risk_score >= 50, 1, 0) AS flagged, loss IS NOT NULL AS claimant
    FROM quoted_drivers
    LEFT JOIN driver_losses USING (driver_id)
    LEFT JOIN unique_profiles person ON user_id = driver_id)
SELECT audited_by, group_name, count(*) AS n_drivers, avg(risk_score) AS mean_score, avg(premium) AS mean_premium,
    avg(flagged) AS flagged_share, avg(claimant::INT) AS claimant_share,
    avg(flagged) FILTER (claimant) AS true_positive_rate, avg(flagged) FILTER (NOT claimant) AS false_positive_rate
FROM members
GROUP BY ALL
