SELECT
    dataset,
    sample_id,
    least(greatest([
        digits FOR digits IN [
            regexp_extract(lowered, phrasing, 1) FOR phrasing IN [
                'pack of (\d+)', '(\d+)[-\s]pack', '(\d+)\s*pcs', '(\d+)\s*pieces',
                '(\d+)\s*count', '(\d+)\s*ct', '(\d+)\s*pk', 'set of (\d+)', '(\d+)\s*set',
                '(\d+)\s*qty', 'quantity:\s*(\d+)', 'qty:\s*(\d+)', 'count:\s*(\d+)',
                'value:\s*(\d+)'
            ]
        ] IF digits <> ''
    ][1]::DOUBLE, 1), 100)::INT AS pack_quantity
FROM ${catalog_texts}
