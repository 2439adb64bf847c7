SELECT list(DISTINCT run_name) FROM run_predictions
