SELECT
    band,
    count(price) AS n_products,
    100 * count(price) / greatest((SELECT count(*) FROM catalog_train), 1) AS share_pct
FROM ${histogram_bands}
LEFT JOIN catalog_train ON isfinite(price) AND price >= low AND price < high
GROUP BY band
