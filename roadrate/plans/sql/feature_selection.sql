WITH centred AS (
    SELECT feature, label, x, avg(x) OVER (PARTITION BY feature) AS overall, avg(x) OVER own AS within_label,
        min(x) OVER own < max(x) OVER own AS varies
    FROM (SELECT feature, label, coalesce(scaled_value, 0) AS x FROM training_set_run WHERE NOT is_test)
    WINDOW own AS (PARTITION BY feature, label)),
scored AS (
    SELECT feature, if(count(DISTINCT label) = 2 AND count(*) >= 3 AND bool_or(varies),
        sum((within_label - overall) ** 2) / (sum((x - within_label) ** 2) / (count(*) - 2)), NULL) AS f_score
    FROM centred GROUP BY feature)
SELECT *, (row_number() OVER (ORDER BY round(f_score, 6) DESC NULLS LAST, feature))::INT AS feature_rank,
    feature_rank <= 30 AS selected
FROM scored
