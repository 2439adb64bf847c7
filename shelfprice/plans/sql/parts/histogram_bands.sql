SELECT *
FROM (VALUES
    ('0_10', 0, 10),
    ('10_20', 10, 20),
    ('20_30', 20, 30),
    ('30_50', 30, 50),
    ('50_100', 50, 100),
    ('100_up', 100, 'infinity'::DOUBLE)
) AS bands(band, low, high)
