SELECT user_id AS driver_id, coalesce(sum(severity), 0) AS loss FROM unique_labels WHERE claim > 0 GROUP BY user_id
