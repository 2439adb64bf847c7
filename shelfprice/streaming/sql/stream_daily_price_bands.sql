SELECT
    changed_at::DATE AS change_date,
    coalesce(band, 'unpriced') AS band,
    count(*) AS n_updates,
    avg(price) FILTER (low IS NOT NULL) AS mean_price
FROM (SELECT DISTINCT ON (update_id) * FROM catalog_updates WHERE changed_at IS NOT NULL)
LEFT JOIN ${histogram_bands} ON isfinite(price) AND price >= low AND price < high
GROUP BY ALL
