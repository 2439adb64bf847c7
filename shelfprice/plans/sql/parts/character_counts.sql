SELECT
    dataset,
    sample_id,
    length(content)::INT AS text_length,
    len(words)::INT AS word_count,
    coalesce(len(regexp_split_to_array(catalog_content, '[.!?]+')), 0)::INT AS sentence_count,
    coalesce(list_avg([length(word) FOR word IN words]), 0) AS avg_word_length,
    len(regexp_extract_all(content, '\p{Nd}'))::INT AS digit_count,
    len(regexp_extract_all(content, '\p{Lu}'))::INT AS upper_count,
    len(regexp_extract_all(content, '[^\pL\pN\t-\r\x85\pZ]'))::INT AS punctuation_count,
    digit_count / greatest(text_length, 1) AS digit_ratio
FROM (SELECT *, regexp_extract_all(content, '[^\t-\r\x85\pZ]+') AS words FROM ${catalog_texts})
