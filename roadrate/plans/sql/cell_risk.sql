SELECT floor(100 * lat + 0.5)::INT AS cell_lat, floor(100 * lon + 0.5)::INT AS cell_lon, count(*) AS n_area_rows,
    avg(crime_index) FILTER (isfinite(crime_index)) AS crime_index,
    avg(accident_index) FILTER (isfinite(accident_index)) AS accident_index,
    avg(repair_cost_index) FILTER (isfinite(repair_cost_index)) AS repair_cost_index,
    avg(parts_availability_index) FILTER (isfinite(parts_availability_index)) AS parts_availability_index
FROM area_context
WHERE isfinite(lat) AND isfinite(lon)
GROUP BY ALL
