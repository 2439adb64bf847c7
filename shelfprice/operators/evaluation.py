"""Evaluation of predicted prices against the ground truth.

Predictions have ``run_name``, ``sample_id`` and ``price``. IDs may be null, unknown or duplicated,
and every duplicate is counted. The ground truth has ``price`` and a unique ``sample_id``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    grouping,
    lit,
    row_number,
    when,
)

from shelfprice.functions import metrics
from shelfprice.functions.columns import (
    constant_array,
    finite_or_null,
    is_finite,
    alias_columns,
    record,
)
from shelfprice.functions.prices import ERROR_BANDS, band_names, price_band
from shelfprice.operators.joins import skew_aware_join
from shelfprice.session import collect_small, materialize

ALL_BANDS = "all"


def join_predictions_to_truth(
    predictions_df: DataFrame, truth_df: DataFrame, join_key: str = "sample_id"
) -> DataFrame:
    """Inner join predicted and true prices as ``predicted`` and ``actual``, keeping finite ones."""
    has_finite_price = is_finite(col("price"))
    predicted_df = predictions_df.filter(has_finite_price).withColumnRenamed(
        "price", "predicted"
    )
    actual_df = truth_df.filter(has_finite_price).select(
        join_key, col("price").alias("actual")
    )
    return skew_aware_join(predicted_df, actual_df, join_key, "inner")


def get_price_columns() -> tuple[Column, Column]:
    """Return the predicted and actual price columns, in the order the metric functions expect."""
    return col("predicted"), col("actual")


def compute_run_metrics(predictions_df: DataFrame, truth_df: DataFrame) -> DataFrame:
    """Compute each run's coverage, error metrics, target check and per-band SMAPE (``bands``)."""
    actual_df = truth_df.select(
        "sample_id",
        finite_or_null(col("price")).alias("actual"),
        lit(True).alias("known"),
    )
    # Materialize the join because coverage and errors are aggregated by different keys.
    joined_df = skew_aware_join(
        predictions_df.select("run_name", "sample_id", "price"), actual_df, "sample_id"
    )
    joined_df = materialize(joined_df).withColumns(
        {
            "predicted": finite_or_null(col("price")),
            "band": price_band(col("actual"), ERROR_BANDS),
        }
    )
    price_cols = get_price_columns()
    smape = col("smape")
    matched_df = joined_df.filter("known")
    coverage_df = matched_df.groupBy("run_name").agg(
        count_distinct("sample_id").alias("n_covered")
    )
    metric_exprs = {
        "n_extra": count_if(col("known").isNull()),
        "smape": metrics.smape_masked(*price_cols),
        "log_smape": metrics.log_smape(*price_cols),
        "mae": metrics.mae(*price_cols),
        "mape": metrics.mape(*price_cols),
        "rmse": metrics.rmse(*price_cols),
        "r2": metrics.r2(*price_cols),
        "bands": _aggregate_band_metrics(),
    }
    return (
        joined_df.groupBy("run_name")
        .agg(
            metrics.pair_count(*price_cols).alias("n_samples"),
            *alias_columns(metric_exprs),
        )
        .join(coverage_df, "run_name", "left")
        .select(
            "run_name",
            "n_samples",
            (truth_df.count() - coalesce("n_covered", lit(0))).alias("n_missing"),
            *metric_exprs,
            (smape - metrics.SMAPE_TARGET).alias("gap"),
            coalesce(smape < metrics.SMAPE_TARGET, lit(False)).alias("meets_target"),
        )
    )


def compute_band_metrics(joined_df: DataFrame) -> DataFrame:
    """Compute each run's SMAPE per actual price band and overall."""
    banded_df = joined_df.withColumn(
        "price_band", price_band(col("actual"), ERROR_BANDS)
    )
    band = when(grouping("price_band") == 1, ALL_BANDS).otherwise(col("price_band"))
    return (
        banded_df.groupingSets(
            [("run_name", "price_band"), ("run_name",)], "run_name", "price_band"
        )
        .agg(
            band.alias("band"),
            F.count("*").alias("n_samples"),
            metrics.smape_masked(*get_price_columns()).alias("smape"),
        )
        .drop("price_band")
        .dropna(subset="band")
    )


def rank_runs_by_smape(joined_df: DataFrame) -> DataFrame:
    """Compute the three SMAPE variants per run, and its rank (``place``) by floored SMAPE."""
    run_metrics_df = joined_df.groupBy("run_name").agg(
        F.count("*").alias("n_samples"),
        metrics.smape_raw(*get_price_columns()).alias("smape_raw"),
        metrics.smape_masked(*get_price_columns()).alias("smape_masked"),
        metrics.smape_floor(*get_price_columns()).alias("smape_floor"),
    )
    # An unpartitioned window is safe here: there is only one row per run.
    rank_window = Window.orderBy(
        metrics.round_for_ranking(col("smape_floor")), "run_name"
    )
    return run_metrics_df.withColumn("place", row_number().over(rank_window))


def compute_prediction_errors(joined_df: DataFrame) -> DataFrame:
    predicted, actual = get_price_columns()
    return joined_df.select(
        "run_name",
        "sample_id",
        actual.alias("actual_price"),
        predicted.alias("predicted_price"),
        F.abs(actual - predicted).alias("absolute_error"),
        metrics.percentage_error(predicted, actual).alias("percentage_error"),
    )


def get_expected_predictions(
    predictions_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return the expected ``run_name`` and ``sample_id`` pairs, one per run and product."""
    runs = collect_small(predictions_df.select("run_name").distinct(), "runs")
    run_names = constant_array([run.run_name for run in runs], "string")
    return products_df.select(explode(run_names).alias("run_name"), "sample_id")


def find_unmatched_ids(predictions_df: DataFrame, truth_df: DataFrame) -> DataFrame:
    """Find each run's ``no_prediction`` and ``no_truth`` IDs, with their prediction row counts."""
    join_keys = ["run_name", "sample_id"]
    prediction_counts_df = (
        predictions_df.dropna(subset="sample_id").groupBy(*join_keys).count()
    )
    expected_df = get_expected_predictions(predictions_df, truth_df).withColumn(
        "known", lit(True)
    )
    has_truth, count = col("known"), col("count")
    return (
        expected_df.join(prediction_counts_df, join_keys, "full")
        .filter(has_truth.isNull() | count.isNull())
        .select(
            *join_keys,
            when(has_truth, "no_prediction").otherwise("no_truth").alias("problem"),
            coalesce(count, lit(0)).alias("n_rows"),
        )
    )


def _aggregate_band_metrics() -> Column:
    """Aggregate ``band``, ``n_samples`` and ``smape`` into an array of non-empty price bands."""
    predicted, actual = get_price_columns()
    predicted_by_band = {
        name: when(col("band") == name, predicted) for name in band_names(ERROR_BANDS)
    }
    summaries = [
        record(
            band=lit(name),
            n_samples=F.count(band_predicted),
            smape=metrics.smape_masked(band_predicted, actual),
        )
        for name, band_predicted in predicted_by_band.items()
    ]
    return F.filter(array(*summaries), lambda summary: summary["n_samples"] > 0)
