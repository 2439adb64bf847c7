SELECT
    dataset,
    sample_id,
    title,
    description,
    array_to_string([
        lower(part)
            .regexp_replace('(http|www)[^\t-\r\x85\pZ]+', '', 'g')
            .regexp_replace('[^\pL\pN_]+', ' ', 'g')
            .trim()
        FOR part IN [title, description]
    ], ' ') AS all_text,
    pack_quantity,
    brand,
    length(all_text)::INT AS text_len,
    len(regexp_extract_all(all_text, '\S+'))::INT AS num_words,
    length(replace(all_text, ' ', '')) / greatest(num_words, 1) AS avg_word_len,
    len(regexp_extract_all(all_text, '\p{Nd}'))::INT AS num_digits,
    len(regexp_extract_all(title || description, '\p{Lu}'))::INT AS num_upper,
    len(regexp_extract_all(all_text, '\p{Ll}'))::INT AS num_lower
FROM ${titles}
JOIN ${pack_quantities} USING (dataset, sample_id)
JOIN ${brands} USING (dataset, sample_id)
