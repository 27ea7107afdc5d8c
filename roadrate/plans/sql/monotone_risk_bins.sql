WITH cells AS (
    SELECT unnest(['pct_excess_speed', 'events_per_100km']) AS feature,
        unnest([pct_excess_speed, events_per_100km]) AS x, risk_probability
    FROM dashboard_driver_metrics JOIN current_scores USING (driver_id)),
placed AS (
    SELECT *, 1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY round(x, 9)) - 1)
        // count(*) OVER (PARTITION BY feature) AS tenth
    FROM cells)
SELECT feature, tenth::INT AS bin_no, count(*) AS n_drivers, avg(x) AS mean_value, avg(risk_probability) AS mean_risk,
    coalesce(mean_risk >= lag(mean_risk) OVER (PARTITION BY feature ORDER BY tenth) - 1e-9, true) AS non_decreasing
FROM placed
GROUP BY feature, tenth
