SELECT * FROM driver_features WHERE n_trips >= 5
