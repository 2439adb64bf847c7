WITH candidates AS (
    SELECT
        dataset,
        sample_id,
        [
            regexp_replace(name, '[\t-\r\x85\pZ]+\z', '') FOR name IN [
                regexp_extract(content, '(?i)brand:[\t-\r\x85\pZ]*([a-z0-9][a-z0-9\t-\r\x85\pZ&''-]+)', 1),
                regexp_extract(content, '(?i)by[\t-\r\x85\pZ]+([a-z][a-z0-9\t-\r\x85\pZ&''-]+)', 1),
                regexp_extract(content, '(?i)from[\t-\r\x85\pZ]+([a-z][a-z0-9\t-\r\x85\pZ&''-]+)', 1),
                regexp_extract(content, '(?i)item name:[\t-\r\x85\pZ]*([a-z][a-z0-9\t-\r\x85\pZ&''-]+)', 1),
                regexp_extract(content, '(?i)^([a-z][a-z0-9\t-\r\x85\pZ&''-]+)', 1)
            ]
        ] AS led,
        regexp_extract(
            split_part(split_part(content, 'Item Name:', 2), chr(10), 1), '[^\t-\r\x85\pZ]+'
        ) AS item_word
    FROM ${catalog_texts}
)
SELECT
    dataset,
    sample_id,
    coalesce(
        [name FOR name IN led IF length(name) BETWEEN 2 AND 29][1],
        if(length(item_word) >= 2, item_word, 'Unknown')
    ) AS brand
FROM candidates
