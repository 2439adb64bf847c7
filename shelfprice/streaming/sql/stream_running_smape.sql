SELECT run_name, n_rows, n_samples, smape, mae
FROM ${evaluate_predictions}
JOIN (SELECT run_name, count(*) AS n_rows FROM run_predictions GROUP BY run_name) USING (run_name)
