WITH texts AS (
    SELECT DISTINCT upload_id, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM trip_uploads),
numbered AS (
    SELECT upload_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line,
        [coalesce(MAP {'limit': 'speed_limit', 'hour': 'hour_of_day'}[trim(heading, ' ')], trim(heading, ' '))
            FOR heading IN string_split(lower(lines[1]), ',')] AS headings
    FROM texts),
picked AS (
    SELECT upload_id, line_no, len(cells) = len(headings) AS whole,
        [if(len(cells) = len(headings), nullif(trim(cells[list_position(headings, wanted)], ' '), ''), NULL)
            FOR wanted IN ['user_id', 'trip_id', 'ts', 'speed', 'accel', 'speed_limit', 'is_brake', 'lat', 'lon',
                'hour_of_day', 'rain']] AS fields
    FROM (SELECT *, string_split(line, ',') AS cells FROM numbered WHERE line_no > 1 AND line <> '')),
parsed AS (
    SELECT *, [if(regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(field AS DOUBLE)), try_cast(field AS DOUBLE), NULL) FOR field IN fields] AS numbers
    FROM picked)
SELECT upload_id, line_no,
    CASE WHEN NOT whole THEN 'malformed' WHEN fields[1] IS NULL OR fields[2] IS NULL THEN 'no_key' ELSE 'ok' END
        AS status,
    fields[1] AS user_id, fields[2] AS trip_id, numbers[3] AS ts, numbers[4] AS speed, numbers[5] AS accel,
    numbers[6] AS speed_limit, numbers[7] AS is_brake, numbers[8] AS lat, numbers[9] AS lon,
    numbers[10] AS hour_of_day, numbers[11] AS rain
FROM parsed
