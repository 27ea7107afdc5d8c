WITH past AS (
    SELECT user_id, count(*) AS n_points, count(DISTINCT trip_id) AS n_trips, avg(speed) AS mean_speed,
        avg(if(speed > speed_limit, 1, 0)) AS over_limit_share,
        avg(if(speed > 1.25 * speed_limit, 1, 0)) AS excess_share,
        avg(if(accel > 2.5 OR accel < -3, 1, 0)) AS hard_event_share,
        avg(if(hour_of_day >= 22 OR hour_of_day BETWEEN 0 AND 5, 1, 0)) AS night_share
    FROM usable_points
    WHERE event_time >= '2025-01-01 00:00:00+00' AND greatest(event_time, received_at) < '2025-04-01 00:00:00+00'
    GROUP BY user_id),
future AS (
    SELECT user_id, count(*) AS n_claims, sum(severity) AS cost FROM unique_labels
    WHERE claim > 0 AND reported_at >= '2025-04-01 00:00:00+00' AND reported_at < '2025-09-28 00:00:00+00'
    GROUP BY user_id)
SELECT past.*, coalesce(n_claims, 0) AS future_claims, coalesce(cost, 0) AS future_severity,
    if(n_claims > 0, 1, 0) AS label
FROM past LEFT JOIN future USING (user_id)
