WITH documents AS (
    SELECT
        dataset,
        sample_id,
        string_split(trim(regexp_replace(lowered, '\s+', ' ', 'g')), '') AS letters
    FROM ${catalog_texts}
),
windows AS (
    SELECT
        dataset,
        sample_id,
        unnest([
            concat(w[1], w[2], w[3], w[4], w[5])
            FOR w IN list_zip(letters, letters[2:], letters[3:], letters[4:], letters[5:])
        ]) AS ahead
    FROM documents
),
counts AS (
    SELECT dataset, sample_id, ahead[:size] AS term, count(*) AS n
    FROM (SELECT *, unnest([3, 4, 5]) AS size FROM windows)
    WHERE length(ahead) >= size
    GROUP BY ALL
),
vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM catalog_train)) / (1 + count(*))) + 1 AS idf
    FROM counts
    WHERE dataset = 'train'
    GROUP BY term
    ORDER BY sum(n) DESC, term
    LIMIT 10000
)
SELECT sample_id, term, n * idf / sqrt(sum((n * idf) ^ 2) OVER (PARTITION BY sample_id)) AS weight
FROM counts
JOIN vocabulary USING (term)
WHERE dataset = 'test'
