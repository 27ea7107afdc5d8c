WITH dated AS (
    SELECT user_id, trip_id, date_trunc('month', make_timestamp(epoch_us(event_time)))::DATE AS month_start,
        if(accel > 2.5 OR accel < -3, 1, 0) AS hard
    FROM unique_points WHERE user_id IS NOT NULL AND trip_id IS NOT NULL AND event_time IS NOT NULL),
own AS (SELECT user_id, month_start, sum(hard) / count(*) AS hard_share FROM dated GROUP BY ALL),
kept AS (
    SELECT later.month_start, count(*) AS retained, count(*) FILTER (later.hard_share < earlier.hard_share) AS improved
    FROM own later JOIN own earlier
        ON earlier.user_id = later.user_id AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
    GROUP BY ALL)
SELECT month_start, count(DISTINCT user_id) AS active_drivers, count(DISTINCT trip_id) AS n_trips,
    n_trips / active_drivers AS trips_per_driver, avg(hard) AS hard_event_share,
    coalesce(retained, 0) AS retained_drivers, coalesce(improved, 0) AS improved_drivers
FROM dated LEFT JOIN kept USING (month_start)
GROUP BY month_start, retained, improved
