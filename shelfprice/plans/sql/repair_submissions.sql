SELECT
    run_name,
    sample_id,
    if(count(price) = 0, 19.99, greatest(avg(price), 0.01)) AS price,
    count(price) = 0 AS is_fallback
FROM (SELECT unnest(${run_names}) AS run_name, sample_id FROM catalog_test)
LEFT JOIN (SELECT * FROM run_predictions WHERE isfinite(price)) USING (run_name, sample_id)
GROUP BY ALL
