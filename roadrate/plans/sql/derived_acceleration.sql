WITH samples AS (
    SELECT trip_id, ts, speed FROM unique_points WHERE trip_id IS NOT NULL AND speed >= 0
    QUALIFY row_number() OVER (PARTITION BY trip_id, ts ORDER BY received_at DESC, point_id DESC) = 1)
SELECT trip_id, ts, speed,
    coalesce((speed - lag(speed) OVER trip) / (30 * (ts::BIGINT - lag(ts) OVER trip)), 0) AS derived_accel,
    if(round(derived_accel, 9) < -0.5, 1, 0) AS braking
FROM samples
WINDOW trip AS (PARTITION BY trip_id ORDER BY ts)
