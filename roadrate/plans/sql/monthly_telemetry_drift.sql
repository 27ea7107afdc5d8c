WITH cells AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS month_start, feature, x
    FROM unique_points UNPIVOT (x FOR feature IN (speed, accel))),
baselines AS (
    SELECT feature, month_start AS first_month, quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts
    FROM cells GROUP BY feature, month_start
    QUALIFY month_start = min(month_start) OVER (PARTITION BY feature)),
shares AS (
    SELECT feature, month_start, first_month, bin_no, count(*) AS n_values,
        greatest(avg(if(len([cut FOR cut IN cuts IF round(cut, 9) < x]) = bin_no, 1, 0)), 1e-4) AS part
    FROM cells JOIN baselines USING (feature), range(10) bins(bin_no)
    GROUP BY ALL)
SELECT a.feature, a.month_start, a.n_values, sum((a.part - e.part) * ln(a.part / e.part)) AS psi
FROM shares a JOIN shares e ON (e.feature, e.month_start, e.bin_no) = (a.feature, a.first_month, a.bin_no)
GROUP BY ALL
