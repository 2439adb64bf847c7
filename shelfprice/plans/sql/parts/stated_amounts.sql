SELECT
    dataset,
    sample_id,
    coalesce(
        try_cast(regexp_extract(content, 'Value:[\t-\r\x85\pZ]*([0-9.]+)', 1) AS DOUBLE), 1
    ) AS stated_value,
    coalesce(
        nullif(regexp_extract(content, 'Unit:[\t-\r\x85\pZ]*([\pL\pN_]+)', 1), ''), 'Count'
    ) AS stated_unit
FROM ${catalog_texts}
