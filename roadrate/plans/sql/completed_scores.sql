-- Delivered scores that carry a value, with the missing one of probability and score derived.
SELECT DISTINCT trim(driver_id, ' ') AS driver_id, score_id, scored_at,
    if(isfinite(feed.risk_probability), feed.risk_probability, feed.risk_score / 100) AS risk_probability,
    if(isfinite(feed.risk_score), feed.risk_score, round_even(least(greatest(100 * feed.risk_probability, 0), 100), 2))
        AS risk_score
FROM score_feed feed
WHERE isfinite(feed.risk_probability) OR isfinite(feed.risk_score)
