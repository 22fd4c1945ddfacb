FROM run_counts
