SELECT driver_id, risk_score, annual_premium, monthly_premium, pricing_tier, behavioral_factor, traditional_factor
FROM quoted_drivers
