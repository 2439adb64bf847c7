SELECT
    model,
    fold,
    count(*) AS n_samples,
    avg(200 * abs(p - t) / (p + t)) AS smape,
    avg(abs(exp(score) - 1 - price)) AS mae
FROM (
    SELECT *, greatest(exp(score) - 1, 0.01) AS p, greatest(price, 0.01) AS t
    FROM oof_scores UNPIVOT (score FOR model IN (ridge, elastic, forest, leaf_boost, depth_boost))
    JOIN ${priced_products} USING (sample_id)
    WHERE isfinite(score) AND score < 100
)
GROUP BY model, fold
