"""Multi-step plans: the feature table, training sets and whole jobs."""
