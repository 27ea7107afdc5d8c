SELECT user_id, count(*) AS n_points, count(cell_lat) AS n_matched,
    avg(crime_index) AS crime_index, avg(accident_index) AS accident_index,
    avg(repair_cost_index) AS repair_cost_index, avg(parts_availability_index) AS parts_availability_index
FROM clean_points
LEFT JOIN cell_risk ON cell_lat = floor(100 * lat + 0.5) AND cell_lon = floor(100 * lon + 0.5)
GROUP BY user_id
