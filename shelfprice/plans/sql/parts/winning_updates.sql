SELECT *
FROM catalog_updates
WHERE sample_id IS NOT NULL AND changed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY changed_at DESC, update_id DESC) = 1
