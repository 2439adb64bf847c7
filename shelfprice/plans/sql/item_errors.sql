SELECT
    run_name,
    sample_id,
    t AS actual_price,
    p AS predicted_price,
    abs(t - p) AS absolute_error,
    100 * abs(t - p) / nullif(abs(t), 0) AS percentage_error
FROM ${price_pairs}
