WITH candidates AS (
    SELECT
        dataset,
        sample_id,
        [
            regexp_replace(name, '[\t-\r\x85\pZ]+\z', '') FOR name IN [
                regexp_extract(lower(content), lead || '[\t-\r\x85\pZ]*([a-z0-9\t-\r\x85\pZ&''-]+)', 1)
                FOR lead IN ['material:'] || [
                    words || '[\t-\r\x85\pZ]' FOR words IN [
                        'made of', 'made from', 'constructed of', 'constructed from', 'premium',
                        'high[- ]quality'
                    ]
                ]
            ]
        ] AS led,
        ' ' || regexp_replace(lowered, '[^\pL\pN_]', ' ', 'g') || ' ' AS words,
        coalesce(
            [name FOR name IN led IF length(name) BETWEEN 2 AND 29][1],
            [
                name FOR name IN [
                    'wood', 'plastic', 'metal', 'steel', 'iron', 'aluminum', 'cotton', 'polyester',
                    'silk', 'leather', 'glass', 'ceramic', 'rubber', 'nylon', 'stainless steel',
                    'fabric', 'wool', 'acrylic', 'canvas', 'crystal', 'silicone'
                ] IF contains(words, ' ' || name || ' ')
            ][1],
            'unknown'
        ) AS found
    FROM ${catalog_texts}
)
SELECT
    dataset,
    sample_id,
    array_to_string(
        [upper(run[1]) || run[2:] FOR run IN regexp_extract_all(found, '[a-z]+|[^a-z]+')], ''
    ) AS material
FROM candidates
