WITH sorted AS (SELECT list(price ORDER BY price) AS prices FROM catalog_train WHERE isfinite(price)),
bounds AS (
    SELECT
        percent * (len(prices) - 1) AS hundredths,
        prices[hundredths // 100 + 1] AS below,
        below + (prices[(hundredths + 99) // 100 + 1] - below) * (hundredths % 100 / 100) AS bound
    FROM (SELECT prices, unnest([1, 99]) AS percent FROM sorted)
)
SELECT *
FROM (
    SELECT
        sample_id,
        price,
        (SELECT min(bound) FROM bounds) AS lower_bound,
        (SELECT max(bound) FROM bounds) AS upper_bound
    FROM catalog_train
)
WHERE isfinite(price) AND price BETWEEN lower_bound AND upper_bound
