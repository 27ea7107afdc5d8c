WITH renewals AS (
    SELECT driver_id, premium AS indicated_premium,
        if(isfinite(current_premium) AND current_premium > 0, current_premium, NULL) AS current_premium
    FROM quoted_drivers LEFT JOIN unique_profiles ON user_id = driver_id)
SELECT *,
    if(current_premium IS NULL, indicated_premium,
        least(greatest(least(greatest(indicated_premium, 0.65 * current_premium), 1.35 * current_premium), 600), 3500))
        AS renewal_premium,
    CASE WHEN renewal_premium < indicated_premium - 1e-6 THEN 'lowered'
        WHEN renewal_premium > indicated_premium + 1e-6 THEN 'raised' ELSE 'none' END AS cap_effect
FROM renewals
