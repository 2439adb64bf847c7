SELECT
    sample_id,
    count(average)::INT AS n_models,
    if(n_models = 0, 19.99, greatest(exp(avg(average)) - 1, 0.01)) AS price
FROM catalog_test
LEFT JOIN (
    SELECT sample_id, model, avg(score) AS average
    FROM (SELECT DISTINCT * FROM test_scores)
        UNPIVOT (score FOR model IN (ridge, elastic, forest, leaf_boost, depth_boost))
    WHERE isfinite(score) AND score < 100
    GROUP BY ALL
) USING (sample_id)
GROUP BY sample_id
