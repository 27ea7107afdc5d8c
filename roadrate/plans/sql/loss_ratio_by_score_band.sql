SELECT greatest(ceil(risk_score / 20), 1)::INT AS band_no, count(*) AS n_drivers, avg(risk_score) AS mean_score,
    avg(premium) AS mean_premium, avg(coalesce(loss, 0)) AS mean_loss, count(loss) / count(*) AS claim_rate,
    mean_loss / mean_premium AS loss_ratio
FROM quoted_drivers LEFT JOIN driver_losses USING (driver_id)
WHERE risk_score BETWEEN 0 AND 100
GROUP BY band_no
