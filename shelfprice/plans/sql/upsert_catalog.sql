SELECT
    sample_id,
    catalog_content,
    image_link,
    if(isfinite(price), price, NULL) AS price,
    update_id,
    status
FROM (
    SELECT *, 'kept' AS status FROM catalog_train ANTI JOIN ${winning_updates} USING (sample_id)
    UNION ALL BY NAME
    SELECT *, if(sample_id IN (SELECT sample_id FROM catalog_train), 'updated', 'inserted') AS status
    FROM ${winning_updates}
)
