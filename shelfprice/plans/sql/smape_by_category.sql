SELECT run_name, category, count(*) AS n_samples, avg(floored_error) AS smape
FROM ${price_pairs}
JOIN ${categories} USING (sample_id)
WHERE dataset = 'test'
GROUP BY ALL
