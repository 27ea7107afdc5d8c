WITH known AS (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL UNION SELECT trip_id FROM trip_labels),
sampled AS (
    SELECT trip_id, count(DISTINCT ts) AS received, max(ts)::BIGINT + 1 AS taken FROM trips WHERE ts >= 0 GROUP BY ALL)
SELECT date_trunc('month', epoch_ms(1000 * try_cast(regexp_extract(trip_id, '_([0-9]{1,10})$', 1) AS BIGINT)))::DATE
        AS month_start,
    count(*) AS n_trips, count(received) AS n_captured, n_captured / n_trips AS capture_rate,
    avg(received / taken) AS sample_rate, capture_rate > 0.95 AS target_met
FROM known LEFT JOIN sampled USING (trip_id)
GROUP BY month_start
