SELECT 'train' AS dataset, * REPLACE (coalesce(catalog_content, '') AS catalog_content)
FROM catalog_train
WHERE NOT isnan(price)
UNION ALL
SELECT 'test', sample_id, coalesce(catalog_content, ''), image_link, NULL FROM catalog_test
