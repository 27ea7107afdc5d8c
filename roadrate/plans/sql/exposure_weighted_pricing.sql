WITH weighted AS (
    SELECT *, unnest(['driver', 'vehicle']) AS entity_type, unnest([user_id, vehicle_id]) AS entity_id,
        if(miles <= 0, 1e-6, coalesce(miles, 1)) AS weight
    FROM trip_pricing_run)
SELECT entity_type, entity_id, count(*) AS n_trips, sum(coalesce(miles, 1)) AS miles,
    weighted_avg(expected_loss, weight) AS expected_loss,
    weighted_avg(premium_multiplier, weight) AS premium_multiplier,
    weighted_avg(suggested_premium, weight) AS suggested_premium
FROM weighted
GROUP BY entity_type, entity_id
