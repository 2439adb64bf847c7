-- Words are fenced with two control characters, so that whole words can be rewritten.
WITH steps AS (
    SELECT
        sample_id,
        lowered,
        regexp_replace(lowered, '(http|www)\S+', '', 'g') AS without_urls,
        regexp_replace(without_urls, '[\x01\x02]', '!', 'g')
            .regexp_replace('([\pL\pN_]+)', chr(1) || '\1' || chr(2), 'g')
            .regexp_replace('\x01fl(\x02\s+\x01)?oz\x02', 'fluid_ounce', 'g')
            .regexp_replace('\x01oz\x02', 'ounce', 'g')
            .regexp_replace('\x01lbs?\x02', 'pound', 'g')
            .regexp_replace('\x01ct\x02', 'count', 'g')
            .regexp_replace('[\x01\x02]', '', 'g') AS spelled_out
    FROM ${catalog_texts}
    WHERE dataset = 'train'
)
SELECT
    sample_id,
    trim(regexp_replace(lowered, '\s+', ' ', 'g')) AS normalized,
    trim(regexp_replace(without_urls, '[^\pL\pN_]+', ' ', 'g')) AS cleaned,
    trim(regexp_replace(spelled_out, '[^\pL\pN_$.]+', ' ', 'g')) AS price_cleaned
FROM steps
