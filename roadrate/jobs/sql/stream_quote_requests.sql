SELECT request_id, score_id, risk_score, annual_premium, monthly_premium, pricing_tier
FROM rated_applicants
WHERE request_id IS NOT NULL
