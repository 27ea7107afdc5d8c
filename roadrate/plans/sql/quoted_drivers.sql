SELECT * EXCLUDE (request_id, score_id) FROM rated_applicants WHERE driver_id IS NOT NULL
