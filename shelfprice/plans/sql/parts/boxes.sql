WITH candidates AS (
    SELECT
        dataset,
        sample_id,
        [
            try_cast([sides.l, sides.w, sides.h] AS DOUBLE[]) FOR sides IN [
                regexp_extract(lowered, 'dimensions:\s*([\d.]+)\s*x\s*([\d.]+)\s*x\s*([\d.]+)',
                    ['l', 'w', 'h']),
                regexp_extract(lowered, 'size:\s*([\d.]+)\s*x\s*([\d.]+)\s*x\s*([\d.]+)',
                    ['l', 'w', 'h']),
                regexp_extract(lowered, 'measurements:\s*([\d.]+)\s*x\s*([\d.]+)\s*x\s*([\d.]+)',
                    ['l', 'w', 'h']),
                regexp_extract(lowered,
                    repeat('(\d[\d.]*)\s*(?:inch|in|"|cm)?\s*x\s*', 2) || '(\d[\d.]*)',
                    ['l', 'w', 'h']),
                regexp_extract(lowered, 'length:\s*([\d.]+).*?width:\s*([\d.]+).*?height:\s*([\d.]+)',
                    ['l', 'w', 'h']),
                regexp_extract(lowered, 'l\s*x\s*w\s*x\s*h:\s*([\d.]+)\s*x\s*([\d.]+)\s*x\s*([\d.]+)',
                    ['l', 'w', 'h'])
            ]
        ] AS found,
        [sides FOR sides IN found IF list_count(sides) = 3][1] AS box
    FROM ${catalog_texts}
)
SELECT
    dataset,
    sample_id,
    box[1] AS length,
    box[2] AS width,
    box[3] AS height,
    if(list_min(box) > 0, box[1] * box[2] * box[3], -1) AS volume
FROM candidates
