SELECT
    category,
    keyword,
    count(sample_id) AS n_products,
    count(*) FILTER (isfinite(price) AND price >= 0) AS n_priced,
    avg(price) FILTER (isfinite(price) AND price >= 0) AS mean_price
FROM ${dictionary}
LEFT JOIN (SELECT * FROM ${keyword_mentions} WHERE dataset = 'train') USING (category, keyword)
GROUP BY ALL
