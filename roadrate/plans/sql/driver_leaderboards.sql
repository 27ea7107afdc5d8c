WITH boards AS (
    SELECT 'lowest_risk' AS board, driver_id, risk_probability AS board_value FROM dashboard_run
    UNION ALL
    SELECT 'best_behavior', driver_id,
        1.5 * pct_excess_speed + hard_accel_rate + hard_brake_rate + events_per_100km / 50
    FROM dashboard_driver_metrics)
SELECT board, (row_number() OVER (PARTITION BY board ORDER BY round(board_value, 9), driver_id))::INT AS place,
    driver_id, driver_name, board_value, n_trips, km_total, predicted_premium
FROM boards JOIN dashboard_run USING (driver_id)
QUALIFY place <= 10
