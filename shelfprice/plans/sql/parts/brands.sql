WITH candidates AS (
    SELECT
        dataset,
        sample_id,
        [
            regexp_replace(name, '[\t-\r\x85\pZ]+\z', '') FOR name IN [
                regexp_extract(content, '(?i)brand:[\t-\r\x85\pZ]*([a-z0-9][a-z0-9\t-\r\x85\pZ&-]+)', 1),
                regexp_extract(content, '(?i)by[\t-\r\x85\pZ]+([a-z][a-z0-9\t-\r\x85\pZ&-]+)', 1),
                regexp_extract(content, '(?i)from[\t-\r\x85\pZ]+([a-z][a-z0-9\t-\r\x85\pZ&-]+)', 1),
                regexp_extract(content, '(?i)item name:[\t-\r\x85\pZ]*([a-z][a-z0-9\t-\r\x85\pZ&-]+)', 1)
            ]
        ] AS led,
        regexp_extract(regexp_extract(content, '(?i)item name:([^,\n]+)', 1), '[^\t-\r\x85\pZ]+')
            AS item_word,
        regexp_extract(content, '[^\t-\r\x85\pZ]+') AS first_word
    FROM ${catalog_texts}
)
SELECT
    dataset,
    sample_id,
    coalesce(
        [name FOR name IN led IF length(name) BETWEEN 2 AND 29][1],
        CASE
            WHEN regexp_matches(item_word, '^\p{Lu}.') THEN item_word
            WHEN length(first_word) < 2 THEN 'Unknown'
            WHEN regexp_matches(first_word, '^\p{Lu}|^\P{Ll}*\p{Lu}\P{Ll}*\z') THEN first_word
            ELSE 'Unknown'
        END
    ) AS brand
FROM candidates
