SELECT listing_id, brand, dense_rank() OVER (ORDER BY brand) - 1 AS brand_code
FROM (
    SELECT listing_id, coalesce(brand, 'Unknown') AS brand FROM listings
    UNION ALL
    SELECT NULL, 'Unknown'
)
QUALIFY listing_id IS NOT NULL
