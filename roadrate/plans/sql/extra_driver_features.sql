WITH driven AS (
    SELECT user_id, stddev_samp(speed) / nullif(avg(speed), 0) AS speed_cv,
        coalesce(list(hour_of_day) FILTER (hour_of_day BETWEEN 0 AND 23), []) AS hours
    FROM clean_points GROUP BY user_id)
SELECT user_id, speed_cv,
    [len([seen FOR seen IN hours IF seen = wanted]) / greatest(len(hours), 1) FOR wanted IN range(24)] AS hour_shares,
    CASE WHEN age <= 20 THEN '16-20' WHEN age <= 25 THEN '21-25' WHEN age <= 35 THEN '26-35'
        WHEN age <= 50 THEN '36-50' WHEN age <= 65 THEN '51-65' WHEN age > 65 THEN '66+' END AS age_category,
    CASE WHEN years_licensed < 3 THEN 'new' WHEN years_licensed < 10 THEN 'intermediate'
        WHEN years_licensed >= 10 THEN 'experienced' END AS experience_level
FROM driven LEFT JOIN unique_profiles USING (user_id)
