SELECT
    dataset,
    sample_id,
    list_any_value([
        try_cast(found.amount AS DOUBLE) * CASE found.unit[1]
            WHEN 'k' THEN 1 WHEN 'g' THEN 0.001 WHEN 'o' THEN 0.0283495 ELSE 0.453592
        END
        FOR found IN [
            regexp_extract(lowered,
                'weight:\s*([\d.]+)\s*(lbs?|pounds?|kg|grams?|g|oz|ounces?)(?:[^\pL\pN_]|\z)',
                ['amount', 'unit']),
            regexp_extract(lowered,
                '([\d.]+)\s*(lbs?|pounds?|kg|grams?|g|oz|ounces?)(?:[^\pL\pN_]|\z)',
                ['amount', 'unit']),
            regexp_extract(lowered, 'weight:\s*([\d.]+)()', ['amount', 'unit'])
        ]
    ]) AS weight_kg
FROM ${catalog_texts}
