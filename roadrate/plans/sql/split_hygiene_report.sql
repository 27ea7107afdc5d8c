WITH driven AS (SELECT DISTINCT trip_id, is_test FROM clean_points JOIN claims_target USING (user_id))
SELECT cohort, count(user_id) AS n_drivers, count(*) FILTER (label = 1) AS n_positive, avg(label) AS positive_share,
    count(DISTINCT label) < 2 AS single_class,
    (SELECT count(*) - count(DISTINCT user_id) FROM claims_target) AS shared_drivers,
    (SELECT count(*) FROM driven WHERE driven.is_test = side) AS n_trips,
    (SELECT count(*) - count(DISTINCT trip_id) FROM driven) AS shared_trips
FROM (VALUES ('train', false), ('test', true)) sides(cohort, side) LEFT JOIN claims_target ON is_test = side
GROUP BY cohort, side
