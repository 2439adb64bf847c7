WITH stop AS (
    SELECT coalesce(list(lower(term)), []) AS words
    FROM word_lists
    WHERE list_kind = 'stop' AND list_name = 'english'
),
documents AS (
    SELECT
        dataset,
        sample_id,
        [w FOR w IN regexp_extract_all(lowered, '[\pL\pN_]{2,}') IF NOT list_contains(ignored, w)]
            AS words
    FROM (SELECT *, (SELECT words FROM stop) AS ignored FROM ${catalog_texts})
),
counts AS (
    SELECT dataset, sample_id, term, count(*) AS n
    FROM (
        SELECT
            dataset,
            sample_id,
            unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
        FROM documents
    )
    GROUP BY ALL
),
vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM catalog_train)) / (1 + count(*))) + 1 AS idf
    FROM counts
    WHERE dataset = 'train'
    GROUP BY term
    HAVING count(*) BETWEEN 2 AND 0.9 * (SELECT count(*) FROM catalog_train)
    ORDER BY sum(n) DESC, term
    LIMIT 5000
)
SELECT sample_id, term, n * idf / sqrt(sum((n * idf) ^ 2) OVER (PARTITION BY sample_id)) AS weight
FROM counts
JOIN vocabulary USING (term)
WHERE dataset = 'test'
