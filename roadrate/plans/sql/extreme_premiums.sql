SELECT side, (row_number() OVER (PARTITION BY side ORDER BY direction * round(premium, 6), driver_id))::INT AS place,
    driver_id, risk_score, annual_premium, monthly_premium, pricing_tier
FROM quoted_drivers, (VALUES ('highest', -1), ('lowest', 1)) sides(side, direction)
QUALIFY place <= 5
