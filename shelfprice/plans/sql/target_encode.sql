WITH labelled AS (
    SELECT
        *,
        if(is_training, (listing_id % 5 + 5) % 5, NULL)::INT AS fold,
        if(is_training, ln(1 + price), NULL) AS y
    FROM ${listing_levels}
),
encoded AS (
    SELECT
        listing_id,
        fold,
        field,
        avg(y) OVER other_folds AS g,
        count(y) OVER same_level AS n,
        sum(y) OVER same_level AS s
    FROM labelled
    WINDOW
        other_folds AS (
            PARTITION BY field ORDER BY fold
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
        ),
        same_level AS (
            PARTITION BY field, level ORDER BY fold
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
        )
)
PIVOT encoded
ON field IN ('brand', 'category')
USING max(if(n < 5, g, (s + 10 * g) / (n + 10))) AS encoded
GROUP BY listing_id, fold
