WITH claimed AS (
    SELECT trip_id, user_id, count(*) AS n_claims, coalesce(sum(severity), 0) AS claim_loss
    FROM unique_labels WHERE claim > 0 GROUP BY ALL)
SELECT claimed.*, max(speed) AS top_speed, min(accel) AS lowest_accel,
    CASE WHEN count(point_id) = 0 THEN 'no_telemetry'
        WHEN NOT bool_or(points.user_id = claimed.user_id) THEN 'other_driver'
        WHEN count(accel) = 0 THEN 'no_accelerometer'
        WHEN bool_or(accel < -3 OR accel > 2.5) THEN 'hard_event'
        ELSE 'calm_driving' END AS finding
FROM claimed LEFT JOIN raw_points points ON points.trip_id = claimed.trip_id
GROUP BY claimed.trip_id, claimed.user_id, n_claims, claim_loss
