SELECT coalesce(pricing_tier, 'All') AS pricing_tier, count(*) AS n_quotes,
    count(*) / (SELECT count(*) FROM quoted_drivers) AS quote_share,
    avg(premium) AS premium_mean, median(premium) AS premium_median,
    min(premium) AS premium_min, max(premium) AS premium_max,
    avg(risk_score) AS score_mean, stddev_samp(risk_score) AS score_std, quantile_cont(risk_score, 0.25) AS score_p25,
    median(risk_score) AS score_p50, quantile_cont(risk_score, 0.75) AS score_p75,
    if(premium_min < premium_max AND min(risk_score) < max(risk_score), corr(risk_score, premium), NULL)
        AS score_premium_corr
FROM quoted_drivers
GROUP BY ROLLUP (quoted_drivers.pricing_tier)
HAVING count(*) > 0
