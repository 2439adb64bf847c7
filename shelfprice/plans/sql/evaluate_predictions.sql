WITH coverage AS (
    SELECT
        run_name,
        (SELECT count(*) FROM true_prices) - count(DISTINCT truth.sample_id) AS n_missing,
        count(*) - count(truth.sample_id) AS n_extra
    FROM run_predictions
    LEFT JOIN true_prices AS truth USING (sample_id)
    GROUP BY run_name
),
errors AS (
    SELECT
        run_name,
        count(*) AS n,
        coalesce(avg(masked_error), 0) AS smape,
        avg(200 * abs(ln((1 + floored_p) / (1 + floored_t))) / ln((1 + floored_p) * (1 + floored_t)))
            AS log_smape,
        avg(abs(p - t)) AS mae,
        avg(100 * abs(p - t) / nullif(abs(t), 0)) AS mape,
        sqrt(avg((p - t) ^ 2)) AS rmse,
        if(min(t) < max(t), 1 - sum((p - t) ^ 2) / sum((t - mean_t) ^ 2), NULL) AS r2
    FROM (SELECT *, avg(t) OVER (PARTITION BY run_name) AS mean_t FROM ${price_pairs})
    GROUP BY run_name
)
SELECT
    run_name,
    coalesce(n, 0) AS n_samples,
    * EXCLUDE (run_name, n),
    smape - 15 AS gap,
    coalesce(smape < 15, false) AS meets_target
FROM coverage
LEFT JOIN errors USING (run_name)
