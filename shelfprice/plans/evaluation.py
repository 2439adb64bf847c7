"""Evaluate prediction files: format validation, error metrics and sampling uncertainty."""

import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expm1,
    lit,
    stddev_samp,
    try_divide,
)
from pyspark.sql.types import StructType

from shelfprice.functions import metrics
from shelfprice.functions.columns import is_finite
from shelfprice.operators import evaluation, keywords, resampling, submissions
from shelfprice.operators.joins import skew_aware_join
from shelfprice.operators.quantiles import compute_group_medians, quantiles
from shelfprice.operators.targets import filter_valid_prices
from shelfprice.session import collect_small, materialize
from shelfprice.sources.location import resolve_job_folder
from shelfprice.sources.outputs import publish, write_csv
from shelfprice.sources.tables import PRICES_SCHEMA, read_file_with_id, read_table

log = logging.getLogger(__name__)

_METRIC_LABELS = {
    "smape": "SMAPE %",
    "log_smape": "log SMAPE %",
    "mae": "MAE",
    "mape": "MAPE %",
    "rmse": "RMSE",
    "r2": "R squared",
    "gap": "gap to target",
}


def evaluate_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each run's coverage, error metrics and whether it meets the SMAPE target."""
    return _evaluate(
        _read_predictions(spark, data_dir),
        _read_ground_truth(spark, data_dir),
        output_dir,
    )


def evaluate_files(
    spark: SparkSession,
    predictions: str,
    truth: str,
    output_dir: str | None = None,
    scale: str = "price",
    id_column: str = "sample_id",
) -> DataFrame:
    """Evaluate a CSV or Parquet file of ``id_column`` and ``price`` against the ground truth.

    If ``scale`` is ``log1p``, the predictions are treated as estimates of ln(1 + price).
    """
    if scale not in ("price", "log1p"):
        raise ValueError(f"scale must be price or log1p, not {scale}")
    schema = (
        PRICES_SCHEMA
        if id_column == "sample_id"
        else StructType(PRICES_SCHEMA.fields[1:])
    )
    predictions_df = read_file_with_id(spark, predictions, id_column, schema)
    if scale == "log1p":
        predictions_df = predictions_df.withColumn("price", expm1("price"))
    if "run_name" not in predictions_df.columns:
        predictions_df = predictions_df.withColumn("run_name", lit(str(predictions)))
    return _evaluate(
        predictions_df, read_file_with_id(spark, truth, id_column, schema), output_dir
    )


def evaluate_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error metrics per true price band and overall."""
    return evaluation.compute_band_metrics(_read_prediction_pairs(spark, data_dir))


def smape_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three SMAPE definitions, which differ at and below zero, and rank the runs."""
    return evaluation.rank_runs_by_smape(_read_prediction_pairs(spark, data_dir))


def smape_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's SMAPE per keyword-based category of the test catalog."""
    test_df = read_table(spark, data_dir, "catalog_test", spread=True)
    category_keywords = keywords.get_category_keywords(
        read_table(spark, data_dir, "word_lists")
    )
    categories = keywords.with_category(test_df, ["sample_id"], category_keywords)
    return (
        skew_aware_join(
            _read_prediction_pairs(spark, data_dir),
            materialize(categories),
            "sample_id",
            "inner",
        )
        .groupBy("run_name", "category")
        .agg(
            count("*").alias("n_samples"),
            metrics.smape_floor(*evaluation.get_price_columns()).alias("smape"),
        )
    )


def item_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each prediction's absolute and percentage error, and write a rounded copy as CSV."""
    errors = evaluation.compute_prediction_errors(
        _read_prediction_pairs(spark, data_dir)
    )
    rounded_cols = {
        name: F.round(name, 2) for name in ("absolute_error", "percentage_error")
    }
    with publish(resolve_job_folder(spark, output_dir)) as version_dir:
        write_csv(errors.withColumns(rounded_cols), version_dir / "errors")
    return errors


def unmatched_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's unmatched ids and which side of the join they are missing from."""
    return evaluation.find_unmatched_ids(
        _read_predictions(spark, data_dir), _read_ground_truth(spark, data_dir)
    )


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run has one row per test product, no extra ids and only positive prices."""
    test_df = read_table(spark, data_dir, "catalog_test")
    return submissions.check_submissions(_read_predictions(spark, data_dir), test_df)


def repair_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair each run into a valid submission and write the result as CSV, partitioned by run."""
    test_df = read_table(spark, data_dir, "catalog_test")
    repaired = materialize(
        submissions.repair_predictions(_read_predictions(spark, data_dir), test_df)
    )
    fallback_counts = repaired.groupBy("run_name").agg(count_if("is_fallback"))
    log.info(
        "fallback prices per run: %s", dict(collect_small(fallback_counts, "runs"))
    )
    with publish(resolve_job_folder(spark, output_dir)) as version_dir:
        write_csv(
            repaired.drop("is_fallback"), version_dir / "submissions", ["run_name"]
        )
    return repaired


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of each run's predictions with that of the training prices."""
    price = col("price")
    train_df = filter_valid_prices(read_table(spark, data_dir, "catalog_train"))
    train_min, train_median, train_max = (
        lit(value).cast("double")
        for value in quantiles(train_df, price, [0, 0.5, 1]).values
    )
    predictions = _read_predictions(spark, data_dir).filter(is_finite(price))
    summary = predictions.groupBy("run_name").agg(
        count("*").alias("n"),
        avg(price).alias("mean"),
        stddev_samp(price).alias("std"),
        F.min(price).alias("minimum"),
        F.max(price).alias("maximum"),
        count_if(~price.between(train_min, train_max)).alias("n_out_of_range"),
    )
    medians = compute_group_medians(predictions, "run_name", ["price"]).toDF(
        "run_name", "median"
    )
    median_ratio = try_divide("median", train_median).alias("median_ratio")
    return summary.join(medians, "run_name").select(
        "run_name",
        "n",
        "mean",
        "std",
        "minimum",
        "median",
        "maximum",
        median_ratio,
        "n_out_of_range",
    )


def random_price_baseline(
    spark: SparkSession, data_dir: str, trials: int = 10
) -> DataFrame:
    """Compute the SMAPE of randomly sampled training prices, a baseline any model must beat."""
    train_df = read_table(spark, data_dir, "catalog_train")
    return resampling.compute_random_baseline_smape(
        train_df, _read_ground_truth(spark, data_dir), trials
    )


def smape_bootstrap_interval(
    spark: SparkSession, data_dir: str, resamples: int = 200
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each run's SMAPE, to tell real gains from noise."""
    return resampling.bootstrap_smape(
        _read_prediction_pairs(spark, data_dir), resamples
    )


def _evaluate(
    predictions: DataFrame, truth: DataFrame, output_dir: str | None
) -> DataFrame:
    """Compute the runs' metrics, and publish them as ``metrics.json`` and ``report.txt``."""
    run_metrics = materialize(evaluation.compute_run_metrics(predictions, truth))
    runs = sorted(collect_small(run_metrics, "runs"))
    for run in runs:
        if run.n_missing:
            log.warning(
                "run %s has no prediction for %d products", run.run_name, run.n_missing
            )
        if run.n_extra:
            log.warning(
                "run %s has %d rows without a true price", run.run_name, run.n_extra
            )
    with publish(
        resolve_job_folder(predictions.sparkSession, output_dir)
    ) as version_dir:
        (version_dir / "metrics.json").write_json(
            [run.asDict(recursive=True) for run in runs]
        )
        (version_dir / "report.txt").write_text("\n".join(_format_report_lines(runs)))
    return run_metrics.drop("bands")


def _format_report_lines(runs: Sequence[Row]) -> Iterator[str]:
    for run in runs:
        status = "meets" if run.meets_target else "misses"
        yield f"{run.run_name}: {status} the SMAPE target of {metrics.SMAPE_TARGET:g}%"
        yield f"  {run.n_samples} pairs, {run.n_missing} products missing, {run.n_extra} rows extra"
        for metric, label in _METRIC_LABELS.items():
            if run[metric] is not None:
                yield f"  {label:<24}{run[metric]:>12.2f}"
        for band in run.bands:
            yield f"  {'SMAPE % at ' + band.band:<24}{band.smape:>12.2f}  ({band.n_samples} pairs)"
        yield ""


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_predictions")


def _read_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "true_prices")


def _read_prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.join_predictions_to_truth(
        _read_predictions(spark, data_dir), _read_ground_truth(spark, data_dir)
    )
