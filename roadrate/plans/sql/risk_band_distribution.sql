WITH bands(band_no, risk_category, pricing_tier) AS (VALUES
    (0, NULL, NULL),
    (1, 'Very Low', 'Tier 1 - Preferred Plus'),
    (2, 'Low', 'Tier 2 - Preferred'),
    (3, 'Medium', 'Tier 3 - Standard'),
    (4, 'High', 'Tier 4 - Standard Plus'),
    (5, 'Very High', 'Tier 5 - High Risk'))
SELECT band_no, bands.risk_category, pricing_tier, count(driver_id) AS n_drivers,
    n_drivers / nullif((SELECT count(*) FROM current_scores), 0) AS driver_share
FROM bands
LEFT JOIN current_scores ON band_no = if(risk_score > -0.1 AND risk_score <= 100, greatest(ceil(risk_score / 20), 1), 0)
GROUP BY band_no, bands.risk_category, pricing_tier
HAVING band_no > 0 OR n_drivers > 0
