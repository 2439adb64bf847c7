WITH quartiles AS (
    SELECT field, quantile_cont(filled, [0.25, 0.5, 0.75]) AS q
    FROM ${listing_numbers}
    WHERE is_training
    GROUP BY field
)
PIVOT (SELECT * FROM ${listing_numbers} JOIN quartiles USING (field))
ON field IN ('feature1', 'feature2', 'feature3')
USING max((filled - q[2]) / coalesce(nullif(q[3] - q[1], 0), 1)) AS scaled
GROUP BY listing_id
