WITH arrived AS (
    SELECT trip_id, max(epoch_us(received_at)) AS micros FROM trips WHERE trip_id IS NOT NULL GROUP BY ALL),
waited AS (
    SELECT micros, (epoch_us(scored_at) - micros) / 3600e6 AS wait_hours
    FROM arrived LEFT JOIN (SELECT DISTINCT trip_id, scored_at FROM trip_score_feed) USING (trip_id))
SELECT date_trunc('month', make_timestamp(micros))::DATE AS month_start, count(*) AS n_trips,
    count(*) FILTER (wait_hours BETWEEN 0 AND 24) AS n_fresh,
    count(*) FILTER (wait_hours > 24) AS n_late,
    count(*) FILTER (wait_hours < 0) AS n_stale,
    count(*) FILTER (wait_hours IS NULL) AS n_unscored,
    n_fresh / n_trips AS fresh_share,
    avg(wait_hours) FILTER (wait_hours >= 0) AS mean_wait_hours
FROM waited
GROUP BY month_start
