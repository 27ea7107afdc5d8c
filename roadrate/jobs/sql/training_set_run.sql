WITH labelled AS (
    SELECT * FROM guarded_targets JOIN driver_feature_run USING (user_id)
    WHERE source = (SELECT if(count(DISTINCT label) = 2, 'claims', 'behavioral_synthetic') FROM claims_target)),
numbers AS (
    SELECT * FROM (
        SELECT user_id, source, COLUMNS(* EXCLUDE (user_id, source, is_test, target_score, threshold, label, n_trips,
            policy_id, vehicle_id, gender, primary_use, make, model_name, variant_name))::DOUBLE
        FROM labelled)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (user_id, source))))
    WHERE source = 'claims'
        OR NOT (suffix(feature, '_rate') OR feature IN ('speed_over_limit_mean', 'excessive_speed_mean'))),
texts AS (
    SELECT user_id, is_test, unnest(['gender', 'primary_use', 'make', 'model_name', 'variant_name']) AS attribute,
        unnest([gender, primary_use, make, model_name, variant_name]) AS given
    FROM labelled),
levels AS (
    SELECT attribute, given AS seen FROM texts WHERE NOT is_test AND given IS NOT NULL GROUP BY attribute, given
    QUALIFY count(*) OVER (PARTITION BY attribute) <= 16),
cells AS (
    SELECT user_id, feature, x, is_test, label, source FROM (
        SELECT user_id, feature, x FROM numbers
        UNION ALL
        SELECT user_id, attribute || '_' || seen, if(given = seen, 1, 0) FROM texts JOIN levels USING (attribute))
    JOIN labelled USING (user_id)),
scales AS (
    SELECT feature, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM cells WHERE NOT is_test GROUP BY feature)
SELECT user_id, feature, (x - mean) / deviation AS scaled_value, is_test, label, source AS label_source
FROM cells JOIN scales USING (feature)
