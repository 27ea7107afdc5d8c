WITH fixes AS (
    SELECT trip_id, ts, radians(lat) AS phi, radians(lon) AS lam FROM unique_points
    WHERE trip_id IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
    QUALIFY row_number() OVER (PARTITION BY trip_id, ts ORDER BY received_at DESC, point_id DESC) = 1),
legs AS (
    SELECT trip_id, sin((phi - lag(phi) OVER trip) / 2) ** 2
        + cos(phi) * cos(lag(phi) OVER trip) * sin((lam - lag(lam) OVER trip) / 2) ** 2 AS h
    FROM fixes
    WINDOW trip AS (PARTITION BY trip_id ORDER BY ts))
SELECT trip_id, count(*) AS n_points, sum(2 * 6371 * asin(sqrt(least(coalesce(h, 0), 1)))) AS trip_km
FROM legs
GROUP BY trip_id
