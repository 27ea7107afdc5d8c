WITH steps AS (
    SELECT trip_id, expected_loss, 1200 * risk_factor AS p1, p1 * usage_factor AS p2, p2 * behavior_factor AS p3,
        p3 * driver_factor AS p4, p4 * vehicle_factor AS p5, p5 * area_factor AS p6,
        least(greatest(p6 * 0.97 * 1.03 * 1.02, 660), 2520) AS rule_premium
    FROM trip_rating_input JOIN trip_usage_factors USING (trip_id) JOIN trip_policy_factors USING (trip_id)),
moved AS (
    SELECT *, [if(abs(x) < 1e-9, 0, x) FOR x IN [p1 - 1200, p2 - p1, p3 - p2, p4 - p3, p5 - p4, p6 - p5]] AS moves,
        sum(expected_loss) OVER () / sum(rule_premium) OVER () AS ratio
    FROM steps)
SELECT trip_id, moves[1] AS risk_adj, moves[2] AS usage_adj, moves[3] AS behavior_adj, moves[4] AS driver_adj,
    moves[5] AS vehicle_adj, moves[6] AS area_adj, rule_premium, expected_loss,
    rule_premium * if(ratio > 0, ratio / 0.75, 1) AS calibrated_premium
FROM moved
