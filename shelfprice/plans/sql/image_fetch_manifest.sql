SELECT file_name, min(image_link) AS image_link, count(*) AS n_products
FROM (
    SELECT image_link, [piece FOR piece IN string_split(image_link, '/') IF piece <> ''][-1] AS file_name
    FROM (SELECT image_link FROM catalog_train UNION ALL SELECT image_link FROM catalog_test)
)
ANTI JOIN image_files USING (file_name)
WHERE file_name IS NOT NULL
GROUP BY file_name
