-- The behaviour of drivers with five trips or more, a quarter of them held out.
SELECT *, ('0x' || left(md5(user_id || ':42'), 8))::BIGINT % 10000 < 2500 AS is_test
FROM driver_behavior_features
WHERE n_trips >= 5
