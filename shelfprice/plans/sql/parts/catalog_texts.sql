-- Both catalogs. In `lowered`, white space other than space and line feed has become a tab, so
-- that \s finds all of it. In `bounded`, other scripts' word characters have also become an
-- underscore, so that \b knows them.
SELECT
    *,
    coalesce(catalog_content, '') AS content,
    regexp_replace(lower(content), '[^\PZ ]|[\v\f\r\x85]', chr(9), 'g') AS lowered,
    regexp_replace(lowered, '[^\PLa-z]|[^\PN0-9]', '_', 'g') AS bounded
FROM (
    SELECT 'train' AS dataset, sample_id, catalog_content, price FROM catalog_train
    UNION ALL
    SELECT 'test', sample_id, catalog_content, NULL FROM catalog_test
)
