WITH training AS (
    SELECT min(price) AS lowest, median(price) AS middle, max(price) AS highest FROM ${priced_products}
)
SELECT
    run_name,
    count(*) AS n,
    avg(price) AS mean,
    stddev_samp(price) AS std,
    min(price) AS minimum,
    median(price) AS median,
    max(price) AS maximum,
    median(price) / nullif((SELECT middle FROM training), 0) AS median_ratio,
    count(*) FILTER (
        price < (SELECT lowest FROM training) OR price > (SELECT highest FROM training)
    ) AS n_out_of_range
FROM run_predictions
WHERE isfinite(price)
GROUP BY run_name
