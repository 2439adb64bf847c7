SELECT
    dataset,
    count(sample_id) AS n_products,
    count(*) FILTER (regexp_matches(lowered, '\S')) AS n_with_text,
    count(*) FILTER (octet_length(file_bytes) > 0) AS n_with_file,
    count(embedding) AS n_with_vector,
    count(embedding) FILTER (regexp_matches(lowered, '\S') AND octet_length(file_bytes) > 0)
        AS n_complete
FROM (VALUES ('train'), ('test')) AS datasets(dataset)
LEFT JOIN ${catalog_texts} USING (dataset)
LEFT JOIN image_files USING (sample_id)
LEFT JOIN ${usable_vectors} USING (sample_id)
GROUP BY dataset
