SELECT DISTINCT *, trim(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), ' ') AS driver_name
FROM driver_profile
