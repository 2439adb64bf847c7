SELECT
    sample_id,
    total_volume,
    total_weight,
    pack_multiplier,
    if(isfinite(price), if(total_volume = 0, 0, price / total_volume), NULL) AS price_per_volume,
    if(isfinite(price), if(total_weight = 0, 0, price / total_weight), NULL) AS price_per_weight,
    if(isfinite(price), price / pack_multiplier, NULL) AS price_per_pack
FROM ${measured_totals}
JOIN catalog_train USING (sample_id)
WHERE dataset = 'train'
