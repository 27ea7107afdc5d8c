SELECT trip_id, ts, * EXCLUDE (trip_id, ts)
FROM trips
WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id, ts ORDER BY received_at DESC, point_id DESC) = 1
