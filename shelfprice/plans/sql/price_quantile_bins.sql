WITH sorted AS (SELECT list(price ORDER BY price) AS prices FROM ${priced_products}),
deciles AS (
    SELECT
        decile * (len(prices) - 1) AS tenths,
        prices[tenths // 10 + 1] AS below,
        below + (prices[(tenths + 9) // 10 + 1] - below) * (tenths % 10 / 10) AS edge
    FROM (SELECT prices, unnest(range(11)) AS decile FROM sorted)
)
SELECT
    sample_id,
    greatest(0, len([edge FOR edge IN edges IF edge < price]) - 1)::INT AS price_bin,
    edges[price_bin + 1] AS bin_low,
    coalesce(edges[price_bin + 2], bin_low) AS bin_high
FROM (SELECT *, (SELECT list(DISTINCT edge ORDER BY edge) FROM deciles) AS edges FROM ${priced_products})
