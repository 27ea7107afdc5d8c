WITH ranged AS (
    SELECT user_id, speed, min(speed) OVER own AS lo, max(speed) OVER own AS hi
    FROM raw_points WHERE user_id IS NOT NULL AND speed IS NOT NULL
    WINDOW own AS (PARTITION BY user_id))
SELECT user_id AS driver_id, if(hi = lo, 0, least(34, floor((35 * (speed - lo)) / (hi - lo))))::INT AS bin_no,
    count(*) AS n_points, avg(speed) AS mean_speed
FROM ranged
GROUP BY ALL
