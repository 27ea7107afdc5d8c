SELECT user_id, count(*) AS n_points, count(cell_lat) AS hotspot_points, hotspot_points / n_points AS hotspot_share,
    count(DISTINCT trip_id) FILTER (cell_lat IS NOT NULL) AS hotspot_trips,
    count(DISTINCT (cell_lat, cell_lon)) FILTER (cell_lat IS NOT NULL) AS hotspot_cells
FROM unique_points
LEFT JOIN (SELECT * FROM cell_risk WHERE round(accident_index, 9) > 130)
    ON cell_lat = floor(100 * lat + 0.5) AND cell_lon = floor(100 * lon + 0.5)
WHERE user_id IS NOT NULL AND trip_id IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
GROUP BY user_id
