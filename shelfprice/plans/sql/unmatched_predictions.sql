SELECT run_name, sample_id, 'no_prediction' AS problem, 0::BIGINT AS n_rows
FROM (SELECT unnest(${run_names}) AS run_name, sample_id FROM true_prices)
ANTI JOIN run_predictions USING (run_name, sample_id)
UNION ALL
SELECT run_name, sample_id, 'no_truth', count(*)
FROM run_predictions
ANTI JOIN true_prices USING (sample_id)
WHERE sample_id IS NOT NULL
GROUP BY ALL
