SELECT run_name, band, count(*) AS n_samples, coalesce(avg(masked_error), 0) AS smape
FROM ${price_pairs}
JOIN (VALUES
    ('0_10', 0, 10),
    ('10_25', 10, 25),
    ('25_50', 25, 50),
    ('50_100', 50, 100),
    ('100_up', 100, 'infinity'::DOUBLE),
    ('all', '-infinity'::DOUBLE, 'infinity'::DOUBLE)
) AS bands(band, low, high) ON t >= low AND t < high
GROUP BY ALL
