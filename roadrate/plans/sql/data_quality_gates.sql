WITH months AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS month_start, count(*) AS n_rows,
        count(DISTINCT user_id) AS n_drivers,
        avg(if(COLUMNS('^(user_id|trip_id|speed|speed_limit|accel|hour_of_day|rain|lat|lon)$') IS NULL, 1, 0))
            AS "null_\1",
        (count(*) FILTER (speed < 0))::DOUBLE AS speed_negative,
        (count(*) FILTER (abs(lat) > 90))::DOUBLE AS lat_out_of_range,
        (count(*) FILTER (abs(lon) > 180))::DOUBLE AS lon_out_of_range,
        n_drivers::DOUBLE AS distinct_drivers, count(DISTINCT trip_id)::DOUBLE AS distinct_trips
    FROM raw_points GROUP BY month_start)
SELECT month_start, check_name, n_rows, observed,
    CASE WHEN prefix(check_name, 'null_') THEN observed <= 0.3 WHEN check_name = 'distinct_drivers' THEN observed > 100
        WHEN check_name = 'distinct_trips' THEN observed > n_drivers ELSE observed = 0 END AS passed
FROM months UNPIVOT (observed FOR check_name IN (COLUMNS(* EXCLUDE (month_start, n_rows, n_drivers))))
