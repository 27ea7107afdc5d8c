SELECT user_id AS driver_id, hour_of_day, count(*) AS n_points,
    count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS point_share
FROM raw_points
WHERE user_id IS NOT NULL AND hour_of_day BETWEEN 0 AND 23
GROUP BY user_id, hour_of_day
