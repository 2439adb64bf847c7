WITH elements AS (
    SELECT
        dataset,
        sample_id,
        embedding IS NOT NULL AS has_vector,
        place,
        coalesce(embedding[place + 1], 0) AS element
    FROM (SELECT dataset, sample_id, unnest(range(32)) AS place FROM ${catalog_texts})
    LEFT JOIN ${usable_vectors} USING (sample_id)
),
quartiles AS (
    SELECT place, quantile_cont(element, [0.25, 0.5, 0.75]) AS q
    FROM elements
    WHERE dataset = 'train'
    GROUP BY place
)
SELECT dataset, sample_id, has_vector, COLUMNS('^(\d+)') AS 'embedding_\1'
FROM (
    PIVOT (SELECT * FROM elements JOIN quartiles USING (place))
    ON place IN (
        0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15,
        16, 17, 18, 19, 20, 21, 22, 23, 24, 25, 26, 27, 28, 29, 30, 31
    )
    USING any_value((element - q[2]) / coalesce(nullif(q[3] - q[1], 0), 1))
    GROUP BY dataset, sample_id, has_vector
)
