SELECT * REPLACE (if(isfinite(severity), severity, NULL) AS severity) FROM (SELECT DISTINCT * FROM trip_labels)
