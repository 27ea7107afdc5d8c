-- The labels of the earlier training job. Which drivers it holds out is left to chance.
WITH behavior AS (
    SELECT user_id, count(DISTINCT trip_id) AS n_trips, [
        count(*) FILTER (speed > speed_limit) / n_trips, count(*) FILTER (speed > 1.2 * speed_limit) / n_trips,
        count(*) FILTER (accel > 2) / n_trips, count(*) FILTER (accel < -2.5) / n_trips,
        avg(if(hour_of_day >= 22 OR hour_of_day BETWEEN 0 AND 5, 1, 0)),
        avg(if(hour_of_day IN (7, 8, 9, 17, 18, 19), 1, 0)), avg(if(rain > 0, 1, 0)),
        avg(speed), max(speed), coalesce(stddev_samp(speed), 0)] AS inputs
    FROM capped_points GROUP BY user_id HAVING n_trips >= 5),
scaled AS (
    SELECT user_id, n_trips,
        coalesce((x - min(x) OVER kind) / nullif(max(x) OVER kind - min(x) OVER kind, 0), 0) AS unit
    FROM (SELECT user_id, n_trips, unnest(range(10)) AS slot, unnest(inputs) AS x FROM behavior)
    WINDOW kind AS (PARTITION BY slot)),
scored AS (SELECT user_id, n_trips, avg(unit) AS composite_score FROM scaled GROUP BY ALL)
SELECT scored.*, if(round(composite_score, 9) >= round(quantile_cont(composite_score, 0.7) OVER (), 9), 1, 0) AS label,
    if(age < 25, 1, 0) AS young_driver, if(age > 65, 1, 0) AS senior_driver
FROM scored LEFT JOIN clean_driver_profile USING (user_id)
