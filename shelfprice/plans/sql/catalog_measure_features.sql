SELECT
    * EXCLUDE (numbers, total_volume, total_weight, pack_multiplier),
    total_volume,
    total_weight,
    pack_multiplier
FROM ${measured_totals}
JOIN ${character_counts} USING (dataset, sample_id)
JOIN ${wording_flags} USING (dataset, sample_id)
JOIN ${mentioned_numbers} USING (dataset, sample_id)
