WITH slots AS (
    SELECT field, level, row_number() OVER (ORDER BY field, level) - 1 AS slot
    FROM (SELECT DISTINCT field, level FROM ${listing_levels} WHERE is_training)
)
SELECT
    listing_id,
    max(slot) FILTER (field = 'brand') AS brand_slot,
    max(slot) FILTER (field = 'category') AS category_slot,
    (SELECT count(*) FROM slots) AS n_slots
FROM ${listing_levels}
LEFT JOIN slots USING (field, level)
GROUP BY listing_id
