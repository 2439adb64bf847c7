SELECT * EXCLUDE (score) REPLACE (
    coalesce(length, -1) AS length,
    coalesce(width, -1) AS width,
    coalesce(height, -1) AS height,
    coalesce(weight_kg, -1) AS weight_kg
)
FROM ${stated_amounts}
JOIN ${boxes} USING (dataset, sample_id)
JOIN ${extended_brands} USING (dataset, sample_id)
JOIN ${materials} USING (dataset, sample_id)
JOIN ${weights} USING (dataset, sample_id)
JOIN ${categories} USING (dataset, sample_id)
JOIN ${premium_scores} USING (dataset, sample_id)
JOIN ${section_sizes} USING (dataset, sample_id)
