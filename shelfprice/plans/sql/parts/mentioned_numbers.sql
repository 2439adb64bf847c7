SELECT
    dataset,
    sample_id,
    regexp_extract_all(content, '\d+\.?\d*')::DOUBLE[] AS numbers,
    len(numbers)::INT AS num_values_count,
    coalesce(list_max(numbers), 0) AS num_values_max,
    coalesce(list_min(numbers), 0) AS num_values_min,
    coalesce(list_avg(numbers), 0) AS num_values_mean,
    coalesce(list_stddev_pop(numbers), 0) AS num_values_std
FROM ${catalog_texts}
