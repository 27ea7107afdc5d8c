WITH paused AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM timely_points),
numbered AS (
    SELECT *, sum(if(pause > 300e6, 1, 0)) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no FROM paused)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS n_points,
    avg(speed) AS mean_speed, count(*) FILTER (accel > 2.5 OR accel < -3) AS hard_events
FROM numbered
GROUP BY user_id, session_no
