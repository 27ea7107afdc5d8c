WITH driven AS (SELECT user_id, count(DISTINCT trip_id) AS n_trips FROM clean_points GROUP BY user_id)
SELECT user_id, n_trips, count(*) FILTER (claim > 0) AS total_claims, coalesce(sum(severity), 0) AS total_severity,
    total_claims / n_trips AS claim_rate, total_severity / n_trips AS severity_per_trip,
    if(total_claims > 0, 1, 0) AS has_any_claim
FROM driven LEFT JOIN unique_labels USING (user_id)
GROUP BY user_id, n_trips
