SELECT
    run_name,
    count(*) AS n_samples,
    avg(raw_error) AS smape_raw,
    coalesce(avg(masked_error), 0) AS smape_masked,
    avg(floored_error) AS smape_floor,
    (row_number() OVER (ORDER BY smape_floor, run_name))::INT AS place
FROM ${price_pairs}
GROUP BY run_name
