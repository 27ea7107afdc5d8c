SELECT quote.driver_id, score_id, scored_at, quote.risk_score, annual_premium, monthly_premium, pricing_tier
FROM quoted_drivers quote JOIN current_scores USING (driver_id) JOIN completed_scores USING (score_id)
