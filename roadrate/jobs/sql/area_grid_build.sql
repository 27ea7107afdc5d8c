WITH touched AS (
    SELECT floor(100 * lat + 0.5)::INT AS cell_lat, floor(100 * lon + 0.5)::INT AS cell_lon,
        count(*) AS n_points, count(DISTINCT trip_id) AS n_trips, count(DISTINCT user_id) AS n_drivers
    FROM unique_points
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    GROUP BY ALL)
SELECT touched.*, n_area_rows IS NOT NULL AS has_context FROM touched LEFT JOIN cell_risk USING (cell_lat, cell_lon)
