-- One row per listing and categorical column.
UNPIVOT (
    SELECT
        listing_id,
        price,
        coalesce(isfinite(price) AND price >= 0, false) AS is_training,
        coalesce(brand, 'unknown') AS brand,
        coalesce(category, 'unknown') AS category
    FROM listings
)
ON brand, category INTO NAME field VALUE level
