-- The claims target and the behaviour target, each cut at the first share that leaves both classes five drivers.
WITH inputs AS (
    SELECT user_id, is_test, claim_rate, unnest(range(7)) AS slot,
        unnest([severity_per_trip, hard_accel_rate, hard_brake_rate, speed_over_limit_rate, excessive_speed_rate,
            speed_over_limit_mean, excessive_speed_mean]) AS x
    FROM split_drivers JOIN driver_claims USING (user_id)),
scaled AS (
    SELECT *, if(hi = lo, 0, (x - lo) / (hi - lo)) AS unit
    FROM inputs
    JOIN (SELECT slot, min(x) AS lo, max(x) AS hi FROM inputs WHERE NOT is_test GROUP BY slot) USING (slot)),
scores AS (
    SELECT 'claims' AS source, user_id, is_test, 0.7 * claim_rate + 0.3 * unit AS target_score
    FROM scaled WHERE slot = 0
    UNION ALL
    SELECT 'behavioral_synthetic', user_id, is_test, avg(unit) FROM scaled WHERE slot > 0 GROUP BY ALL),
candidates AS (
    SELECT source, unnest(range(9)) AS turn,
        unnest(quantile_cont(target_score, [0.7, 0.65, 0.75, 0.8, 0.85, 0.9, 0.6, 0.5, 0.5])) AS threshold
    FROM scores WHERE NOT is_test GROUP BY source),
fitting AS (
    SELECT source, turn, threshold FROM candidates JOIN scores USING (source) WHERE NOT is_test
    GROUP BY source, turn, threshold
    HAVING turn = 8 OR count(*) FILTER (round(target_score, 9) >= round(threshold, 9)) BETWEEN 5 AND count(*) - 5)
SELECT *, if(round(target_score, 9) >= round(threshold, 9), 1, 0) AS label
FROM scores JOIN (SELECT source, arg_min(threshold, turn) AS threshold FROM fitting GROUP BY source) USING (source)
