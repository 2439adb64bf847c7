SELECT
    price_scale,
    count(x) AS n,
    count(*) - count(x) AS n_excluded,
    avg(x) AS mean,
    stddev_samp(x) AS std,
    var_samp(x) AS variance,
    CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END AS skewness,
    min(x) AS minimum,
    quantile_cont(x, 0.25) AS q25,
    quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q75,
    max(x) AS maximum
FROM (
    SELECT
        if(isfinite(price), price, NULL) AS raw,
        if(raw >= 0, ln(1 + raw), NULL) AS log_plus_one,
        if(raw >= 0, sqrt(raw), NULL) AS root,
        if(raw > 0, ln(raw), NULL) AS log
    FROM catalog_train
) UNPIVOT INCLUDE NULLS (x FOR price_scale IN (raw, log_plus_one, root, log))
GROUP BY price_scale
