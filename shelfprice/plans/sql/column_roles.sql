SELECT
    column_name,
    if(avg(length(cell)) > 20, 'text', 'categorical') AS role,
    avg(length(cell)) AS mean_length,
    count(*) - count(cell) AS n_missing
FROM listings
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (title, description, bullet_points, brand, category))
GROUP BY column_name
UNION ALL
SELECT column_name, 'numeric', NULL, count(*) FILTER (cell IS NULL OR isnan(cell))
FROM listings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (feature1, feature2, feature3))
GROUP BY column_name
