SELECT dataset, sample_id, coalesce(category, 'Other') AS category, coalesce(score, 0)::INT AS score
FROM ${catalog_texts}
LEFT JOIN (
    SELECT dataset, sample_id, category, count(*) AS score
    FROM ${keyword_mentions}
    GROUP BY dataset, sample_id, category, rank
    QUALIFY row_number() OVER (PARTITION BY dataset, sample_id ORDER BY -score, rank, category) = 1
) USING (dataset, sample_id)
