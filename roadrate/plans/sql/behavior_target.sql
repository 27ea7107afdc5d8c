SELECT * EXCLUDE (source) FROM guarded_targets WHERE source = 'behavioral_synthetic'
