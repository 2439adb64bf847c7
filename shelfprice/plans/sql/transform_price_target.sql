SELECT
    sample_id,
    sqrt(price) AS root_price,
    ln(1 + price) AS log_price,
    least(log_price, quantile_cont(log_price, 0.999) OVER ()) AS capped_log_price,
    exp(capped_log_price) - 1 AS capped_price
FROM ${priced_products}
