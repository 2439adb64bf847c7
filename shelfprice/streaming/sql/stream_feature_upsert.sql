-- The winning updates stand in for the training catalog, so that the same extraction rules apply.
WITH catalog_train AS ${winning_updates}
SELECT sample_id, update_id, title, brand, pack_quantity
FROM catalog_train
JOIN ${extract_title_description} USING (sample_id)
JOIN ${extract_brand} USING (sample_id)
JOIN ${extract_pack_quantity} USING (sample_id)
