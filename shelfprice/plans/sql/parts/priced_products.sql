SELECT sample_id, price FROM catalog_train WHERE isfinite(price) AND price >= 0
