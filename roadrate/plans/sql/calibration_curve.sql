SELECT least(9, floor(10 * p))::INT AS bin_no, count(*) AS n_cases, avg(p) AS mean_predicted,
    avg(label) AS observed_rate, avg((p - label) ** 2) AS brier
FROM trip_cases
GROUP BY bin_no
