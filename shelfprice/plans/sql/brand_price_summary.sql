SELECT
    brand,
    count(*) AS n_products,
    count(usable) AS n_priced,
    avg(usable) AS mean_price,
    median(usable) AS median_price,
    median(usable / pack_quantity) AS median_unit_price
FROM (SELECT *, if(isfinite(price) AND price >= 0, price, NULL) AS usable FROM ${catalog_texts})
JOIN ${brands} USING (dataset, sample_id)
JOIN ${pack_quantities} USING (dataset, sample_id)
WHERE dataset = 'train'
GROUP BY brand
