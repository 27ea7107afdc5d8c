WITH classes AS (SELECT *, count(DISTINCT label) OVER (PARTITION BY model_name) = 2 AS mixed FROM driver_cases),
tried AS (
    SELECT model_name, mixed, threshold,
        count(*) FILTER (p >= threshold AND label = 1) AS tp, count(*) FILTER (p >= threshold AND label = 0) AS fp,
        count(*) FILTER (p < threshold AND label = 1) AS fn, count(*) FILTER (p < threshold AND label = 0) AS tn
    FROM (SELECT DISTINCT model_name, mixed, if(mixed, p, 0.5) AS threshold FROM classes)
    JOIN driver_cases USING (model_name)
    GROUP BY ALL),
valued AS (
    SELECT *, unnest(['f1', 'youden', 'cost']) AS objective,
        unnest([2 * tp / (2 * tp + fp + fn), tp / (tp + fn) - fp / (fp + tn), fp + 5 * fn]) AS worth
    FROM tried)
SELECT model_name, objective, threshold, if(mixed, worth, NULL) AS objective_value, tp, fp, fn, tn
FROM valued
QUALIFY row_number() OVER (PARTITION BY model_name, objective
    ORDER BY if(objective = 'cost', 1, -1) * round(worth, 12), if(objective = 'youden', -threshold, threshold)) = 1
