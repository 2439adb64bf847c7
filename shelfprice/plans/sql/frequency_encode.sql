PIVOT (
    SELECT
        listing_id,
        field,
        count(*) FILTER (is_training) OVER (PARTITION BY field, level) AS n,
        count(*) FILTER (is_training) OVER (PARTITION BY field) AS total
    FROM ${listing_levels}
)
ON field IN ('brand', 'category')
USING max(n) AS count, max(n / greatest(total, 1)) AS share
GROUP BY listing_id
