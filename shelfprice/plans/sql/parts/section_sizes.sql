SELECT
    dataset,
    sample_id,
    length(content)::INT AS text_length,
    len(regexp_extract_all(lowered, '\S+'))::INT AS word_count,
    len(regexp_extract_all(lowered, 'bullet point'))::INT AS bullet_count,
    length(regexp_extract(lowered, '(?s)product description:(.*?)(value:|unit:|\n?\z)', 1))::INT
        AS description_length,
    length(
        regexp_extract(lowered, '(?s)item name:(.*?)(bullet point|product description|\n?\z)', 1)
    )::INT AS item_name_length,
    len(regexp_extract_all(lowered, 'feature'))::INT AS feature_count
FROM ${catalog_texts}
