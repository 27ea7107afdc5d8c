"""Row-level building blocks: every function here returns Spark column expressions."""
