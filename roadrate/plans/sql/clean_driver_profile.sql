WITH aged AS (SELECT * REPLACE (coalesce(age, median(age::DOUBLE) OVER ()) AS age) FROM unique_profiles),
filled AS (
    SELECT *, coalesce(annual_mileage_declared, median(annual_mileage_declared::DOUBLE) OVER ()) AS mileage
    FROM aged WHERE age BETWEEN 16 AND 100)
SELECT user_id, policy_id, gender, primary_use, age, if(mileage > 100000, 100000, mileage) AS annual_mileage_declared,
    height_cm, num_drivers, prior_claims_count, tickets_count, dui_flag
FROM filled
