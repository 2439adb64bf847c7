SELECT *, n_missing + n_extra + n_repeated + n_bad_price = 0 AS is_valid
FROM (
    SELECT
        run_name,
        count(*) AS n_rows,
        (SELECT count(*) FROM catalog_test) - count(DISTINCT wanted.sample_id) AS n_missing,
        count(*) - count(wanted.sample_id) AS n_extra,
        count(DISTINCT run.sample_id) FILTER (copies > 1) AS n_repeated,
        count(*) - count(*) FILTER (isfinite(price) AND price > 0) AS n_bad_price
    FROM (SELECT *, count(*) OVER (PARTITION BY run_name, sample_id) AS copies FROM run_predictions)
        AS run
    LEFT JOIN catalog_test AS wanted USING (sample_id)
    GROUP BY run_name
)
