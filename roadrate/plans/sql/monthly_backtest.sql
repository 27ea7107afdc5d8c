WITH dated AS (SELECT *, date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS month_start FROM trip_cases),
paired AS (
    SELECT month_start, avg((1 + sign(claimed.p - quiet.p)) / 2) AS roc_auc
    FROM dated claimed JOIN dated quiet USING (month_start)
    WHERE claimed.label = 1 AND quiet.label = 0
    GROUP BY month_start)
SELECT month_start, count(*) AS n_cases, sum(label)::BIGINT AS n_positive, avg(p) AS mean_predicted,
    avg((p - label) ** 2) AS brier, roc_auc
FROM dated LEFT JOIN paired USING (month_start)
GROUP BY month_start, roc_auc
