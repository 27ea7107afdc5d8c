SELECT trip_id, scored_at, p_claim AS p, max(if(claim > 0, 1, 0)) AS label
FROM unique_trip_scores JOIN trip_labels USING (trip_id)
WHERE p_claim BETWEEN 0 AND 1
GROUP BY ALL
