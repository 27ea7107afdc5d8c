WITH cases AS (
    SELECT sum(severity) AS actual, abs(greatest(exp(log_severity) - 1, 0) - actual) AS miss
    FROM unique_labels JOIN unique_trip_scores USING (trip_id)
    WHERE claim > 0 AND log_severity IS NOT NULL
    GROUP BY trip_id, log_severity
    HAVING actual > 0)
SELECT count(*) AS n_cases, avg(miss) AS mae, sqrt(avg(miss ** 2)) AS rmse, 100 * avg(miss / actual) AS mape,
    if(min(actual) < max(actual), 1 - sum(miss ** 2) / (count(*) * var_pop(actual)), NULL) AS r2
FROM cases
