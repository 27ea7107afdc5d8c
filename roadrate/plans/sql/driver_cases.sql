-- Each model's newest valid probability for each driver whose claims are known.
WITH delivered AS (
    SELECT model_name, trim(driver_id, ' ') AS driver_id, scored_at, score_id,
        if(isfinite(risk_probability), risk_probability, risk_score / 100) AS p
    FROM score_feed)
SELECT model_name, driver_id, p, label
FROM delivered
JOIN (SELECT user_id AS driver_id, max(if(claim > 0, 1, 0)) AS label FROM trip_labels GROUP BY ALL) USING (driver_id)
WHERE p BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY model_name, driver_id ORDER BY scored_at DESC, score_id DESC) = 1
