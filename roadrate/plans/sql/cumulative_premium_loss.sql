WITH levels AS (
    SELECT risk_score_trip, count(*) AS n_trips, sum(calibrated_premium) AS premium, sum(claim_loss) AS loss
    FROM trip_rating_input JOIN usage_pricing_run USING (trip_id)
    GROUP BY risk_score_trip)
SELECT risk_score_trip, n_trips, sum(n_trips) OVER riskier / sum(n_trips) OVER () AS cum_trip_share,
    sum(premium) OVER riskier / sum(premium) OVER () AS cum_premium_share,
    if(sum(loss) OVER () > 0, sum(loss) OVER riskier / sum(loss) OVER (), 0) AS cum_loss_share
FROM levels
WINDOW riskier AS (ORDER BY risk_score_trip)
