WITH scored AS (
    SELECT driver_id, 1.5 * pct_excess_speed + 0.5 * pct_over_limit + hard_accel_rate + hard_brake_rate
        + 0.3 * brake_frequency + 0.2 * night_frac + 0.2 * adverse_frac + events_per_100km / 50 AS behavior_score,
        row_number() OVER (ORDER BY behavior_score) AS place
    FROM dashboard_driver_metrics)
SELECT driver_id, behavior_score,
    (avg(place) OVER (PARTITION BY round(behavior_score, 9)) - 1) / greatest(count(*) OVER () - 1, 1)
        AS risk_probability,
    100 * risk_probability AS risk_score,
    CASE WHEN risk_probability <= 0.2 THEN 'Low' WHEN risk_probability <= 0.5 THEN 'Medium'
        WHEN risk_probability <= 0.8 THEN 'High' ELSE 'Very High' END AS risk_category
FROM scored
