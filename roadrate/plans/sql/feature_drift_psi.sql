-- A row of nulls keeps every feature listed, even without drivers.
WITH padded AS (SELECT * FROM split_drivers UNION ALL BY NAME SELECT false AS is_test),
cells AS (
    SELECT * FROM (SELECT is_test, COLUMNS('_(mean|std|max|rate|per_trip)$') FROM padded)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (is_test))))),
sizes AS (
    SELECT feature, count(x) FILTER (NOT is_test) AS n_train, count(x) FILTER (is_test) AS n_test,
        quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) FILTER (NOT is_test) AS cuts
    FROM cells GROUP BY feature),
bins AS (
    SELECT feature, n_train, n_test, len([cut FOR cut IN cuts IF round(cut, 9) < round(x, 9)]) AS bin_no,
        greatest(count(x) FILTER (NOT is_test) / n_train, 1e-4) AS e,
        greatest(count(x) FILTER (is_test) / n_test, 1e-4) AS a
    FROM cells JOIN sizes USING (feature)
    GROUP BY feature, n_train, n_test, bin_no)
SELECT feature, n_train, n_test, if(n_train > 0 AND n_test > 0, sum((a - e) * ln(a / e)), NULL) AS psi
FROM bins
GROUP BY feature, n_train, n_test
