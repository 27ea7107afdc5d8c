-- Every telemetry row, with the driver id trimmed and non-finite numbers as null.
SELECT * REPLACE (
    trim(user_id, ' ') AS user_id,
    if(isfinite(speed), speed, NULL) AS speed,
    if(isfinite(accel), accel, NULL) AS accel,
    if(isfinite(speed_limit), speed_limit, NULL) AS speed_limit,
    if(isfinite(lat), lat, NULL) AS lat,
    if(isfinite(lon), lon, NULL) AS lon,
    if(isfinite(distance_km), distance_km, NULL) AS distance_km)
FROM trips
