-- Walks through each keyword's occurrences in each text, and looks at the characters around them.
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT dataset, sample_id, price, ' ' || lower(content) || ' ' AS body FROM ${catalog_texts}
),
occurrences AS (
    SELECT *, strpos(body, keyword) AS place FROM texts JOIN ${dictionary} ON contains(body, keyword)
    UNION ALL
    SELECT * REPLACE (place + strpos(body[place + 1:], keyword) AS place)
    FROM occurrences
    WHERE contains(body[place + 1:], keyword)
)
SELECT DISTINCT dataset, sample_id, price, category, keyword, rank
FROM occurrences
WHERE regexp_full_match(body[place - 1] || body[place + length(keyword)], '[^\pL\pN_]{2}')
