-- One row per listing and numeric column, with the training median in place of a missing value.
SELECT
    listing_id,
    field,
    coalesce(isfinite(price) AND price >= 0, false) AS is_training,
    if(
        isfinite(number),
        number,
        coalesce(median(number) FILTER (is_training AND isfinite(number)) OVER (PARTITION BY field), 0)
    ) AS filled
FROM listings UNPIVOT INCLUDE NULLS (number FOR field IN (feature1, feature2, feature3))
