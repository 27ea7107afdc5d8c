-- Each trip's score quintile, from 1 for the riskiest.
WITH cuts AS (SELECT quantile_cont(risk_score_trip, [0.2, 0.4, 0.6, 0.8]) AS cuts FROM trip_rating_input)
SELECT trip_id, 1 + len([cut FOR cut IN cuts IF round(cut, 9) < risk_score_trip]) AS quintile
FROM trip_rating_input, cuts
