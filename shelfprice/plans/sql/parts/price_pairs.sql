SELECT
    run_name,
    sample_id,
    run.price AS p,
    truth.price AS t,
    200 * abs(p - t) / nullif(abs(p) + abs(t), 0) AS raw_error,
    200 * abs(greatest(p, 0) - t) / nullif(greatest(p, 0) + abs(t), 0) AS masked_error,
    greatest(p, 0.01) AS floored_p,
    greatest(t, 0.01) AS floored_t,
    200 * abs(floored_p - floored_t) / (floored_p + floored_t) AS floored_error
FROM run_predictions AS run
JOIN true_prices AS truth USING (sample_id)
WHERE isfinite(run.price) AND isfinite(truth.price)
