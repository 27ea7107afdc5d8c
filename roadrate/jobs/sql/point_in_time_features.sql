SELECT request_id, requests.user_id, requested_at, count(point_id) AS n_points, count(DISTINCT trip_id) AS n_trips,
    avg(speed) AS speed_mean, stddev_samp(speed) AS speed_std, max(speed) AS speed_max,
    count(*) FILTER (speed > speed_limit) / nullif(n_points, 0) AS over_limit_share,
    count(*) FILTER (speed > 1.25 * speed_limit) / nullif(n_points, 0) AS excess_share,
    count(*) FILTER (accel > 2.5) / nullif(n_points, 0) AS hard_accel_share,
    count(*) FILTER (accel < -3) / nullif(n_points, 0) AS hard_brake_share,
    count(*) FILTER (hour_of_day >= 22 OR hour_of_day BETWEEN 0 AND 5) / nullif(n_points, 0) AS night_share,
    max(event_time) AS last_event_time
FROM (SELECT DISTINCT request_id, user_id, requested_at FROM quote_requests) requests
LEFT JOIN usable_points points ON points.user_id = requests.user_id AND received_at <= requested_at
GROUP BY request_id, requests.user_id, requested_at
