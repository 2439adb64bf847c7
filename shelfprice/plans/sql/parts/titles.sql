SELECT
    dataset,
    sample_id,
    regexp_replace(title, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g') AS title,
    regexp_replace(description, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g') AS description
FROM (
    SELECT
        dataset,
        sample_id,
        if(
            regexp_matches(content, '(?i)item name:'),
            regexp_extract(content, '(?is)item name:(.*?)(bullet point|product description|\z)', 1),
            split_part(content, chr(10), 1)
        ) AS title,
        if(
            regexp_matches(content, '(?i)product description:'),
            regexp_extract(content, '(?is)product description:(.*?)(value:|unit:|\z)', 1),
            coalesce(array_to_string(string_split(content, chr(10))[2:], ' '), '')
        ) AS description
    FROM ${catalog_texts}
)
