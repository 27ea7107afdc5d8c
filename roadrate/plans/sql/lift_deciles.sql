WITH placed AS (
    SELECT label, (1 + 10 * (rank() OVER (ORDER BY p DESC) - 1) // count(*) OVER ())::INT AS decile FROM trip_cases)
SELECT decile, count(*) AS n_cases, sum(label)::BIGINT AS n_positive, avg(label) AS claim_rate,
    claim_rate / nullif((SELECT avg(label) FROM trip_cases), 0) AS lift,
    sum(n_positive) OVER (ORDER BY decile) / nullif(sum(n_positive) OVER (), 0) AS cum_capture
FROM placed
GROUP BY decile
