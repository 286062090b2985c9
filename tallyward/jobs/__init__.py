"""Jobs that read sources, apply operators and commit the results to a store."""
