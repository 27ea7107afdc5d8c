"""Feature encoding, Spark ML learners, calibration and model persistence."""
