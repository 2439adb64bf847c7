SELECT
    sample_id,
    price,
    q[1] - 1.5 * (q[2] - q[1]) AS lower_bound,
    q[2] + 1.5 * (q[2] - q[1]) AS upper_bound
FROM (
    SELECT *, quantile_cont(price, [0.25, 0.75]) OVER () AS q FROM catalog_train WHERE isfinite(price)
)
WHERE price BETWEEN lower_bound AND upper_bound
