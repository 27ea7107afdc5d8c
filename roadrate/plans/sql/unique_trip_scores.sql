SELECT DISTINCT trip_id, scored_at,
    if(isfinite(p_claim), p_claim, NULL) AS p_claim,
    if(isfinite(log_severity), log_severity, NULL) AS log_severity,
    if(isfinite(risk_score_trip), risk_score_trip, NULL) AS risk_score_trip
FROM trip_score_feed
