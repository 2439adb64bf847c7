WITH training AS (SELECT listing_id FROM listings WHERE isfinite(price) AND price >= 0),
counts AS (
    SELECT listing_id, field, word, count(*) AS n
    FROM (
        SELECT listing_id, field, unnest(regexp_extract_all(lower(cell), '[\pL\pN_]{2,}')) AS word
        FROM listings UNPIVOT (cell FOR field IN (title, description, bullet_points))
    )
    GROUP BY ALL
),
vocabulary AS (
    SELECT field, word, ln((1 + (SELECT count(*) FROM training)) / (1 + count(*))) + 1 AS idf
    FROM counts
    SEMI JOIN training USING (listing_id)
    GROUP BY field, word
    QUALIFY row_number() OVER (PARTITION BY field ORDER BY sum(n) DESC, word) <= 100
),
moments AS (
    SELECT field, avg(filled) AS mean, stddev_pop(filled) AS deviation
    FROM ${listing_numbers}
    WHERE is_training
    GROUP BY field
)
SELECT
    listing_id,
    field || ':' || word AS feature,
    n * idf / sqrt(sum((n * idf) ^ 2) OVER (PARTITION BY listing_id, field)) AS amount
FROM counts
JOIN vocabulary USING (field, word)
UNION ALL
SELECT listing_id, field || '=' || level, 1
FROM ${listing_levels}
QUALIFY bool_or(is_training) OVER (PARTITION BY field, level)
UNION ALL
SELECT listing_id, field, (filled - mean) / coalesce(nullif(deviation, 0), 1)
FROM ${listing_numbers}
JOIN moments USING (field)
