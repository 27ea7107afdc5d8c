SELECT driver_id, unnest(['Over limit', 'Excess speed', 'Hard accel', 'Hard brake', 'Night', 'Adverse']) AS metric,
    100 * unnest([pct_over_limit, pct_excess_speed, hard_accel_rate, hard_brake_rate, night_frac, adverse_frac])
        AS rate_pct
FROM dashboard_driver_metrics
