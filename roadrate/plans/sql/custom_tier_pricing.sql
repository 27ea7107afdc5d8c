WITH documents AS (SELECT plan_name, try_cast(tiers_json AS JSON) AS body FROM tier_plans),
listed AS (
    SELECT plan_name, unnest(body->'$[*]') AS item, generate_subscripts(body->'$[*]', 1) AS place
    FROM documents WHERE json_type(body) = 'ARRAY'),
tiers AS (
    SELECT plan_name, place, item->>'name' AS tier, try_cast(item->>'prob_lo' AS DOUBLE) AS lo,
        try_cast(item->>'prob_hi' AS DOUBLE) AS hi, try_cast(item->>'mult' AS DOUBLE) AS mult
    FROM listed
    QUALIFY bool_and(coalesce(json_type(item, '$.name') = 'VARCHAR'
        AND json_type(item, '$.prob_lo') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND json_type(item, '$.prob_hi') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND json_type(item, '$.mult') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false)) OVER (PARTITION BY plan_name)),
chosen AS (
    SELECT plan_name, trip_id, false AS used_default, tiers.tier, least(greatest(mult, 0.7), 1.75) AS premium_multiplier
    FROM trip_pricing_run, tiers
    QUALIFY row_number() OVER (PARTITION BY plan_name, trip_id
        ORDER BY if(lo <= p_claim AND p_claim < hi, place, NULL) NULLS LAST, place DESC) = 1
    UNION ALL
    SELECT plan_name, trip_id, true, tier, premium_multiplier
    FROM trip_pricing_run, (SELECT plan_name FROM tier_plans EXCEPT SELECT plan_name FROM tiers))
SELECT *, 1000 * premium_multiplier AS suggested_premium FROM chosen
