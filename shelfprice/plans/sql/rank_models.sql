SELECT
    model,
    count(*)::INT AS n_folds,
    avg(smape) AS mean_smape,
    stddev_pop(smape) AS std_smape,
    (row_number() OVER (
        ORDER BY
            mean_smape,
            list_position(['ridge', 'elastic', 'forest', 'leaf_boost', 'depth_boost'], model)
    ))::INT AS place,
    place <= 3 AS selected
FROM ${fold_scores}
GROUP BY model
