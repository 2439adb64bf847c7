"""Rank, stack and average base models using their stored log-scale scores."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, count, lit, size

from shelfprice.functions.columns import array_mean
from shelfprice.functions.prices import (
    price_from_score,
    price_or_default,
    valid_score_or_null,
)
from shelfprice.models import stacking
from shelfprice.models.blending import search_blends
from shelfprice.models.fitting import average_columns
from shelfprice.models.linear import Ridge, compute_gram_matrix
from shelfprice.models.persistence import publish_model
from shelfprice.operators.folds import with_holdout, with_price_bins
from shelfprice.operators.targets import labelled, filter_valid_prices
from shelfprice.session import materialize
from shelfprice.sources.location import resolve_job_folder
from shelfprice.sources.outputs import publish_submission
from shelfprice.sources.tables import SCORE_COLUMNS, read_table, create_small_table


def fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold SMAPE and MAE for each base model, after converting scores to prices."""
    return stacking.compute_fold_errors(
        _read_scores_with_prices(spark, data_dir), SCORE_COLUMNS
    )


def rank_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the base models by mean fold SMAPE and flag the three selected for stacking."""
    return stacking.rank_models_by_error(fold_scores(spark, data_dir), SCORE_COLUMNS)


def stack_meta_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save per-fold ridge meta-models on the top three models; return the coefficients."""
    stack = stacking.fit_stack(_read_complete_scores(spark, data_dir), SCORE_COLUMNS)
    publish_model(stack, resolve_job_folder(spark, output_dir))
    rows = [
        (meta_model.fold, term, coefficient, meta_model.n_train)
        for meta_model in stack.combiners
        for term, coefficient in meta_model.model.coefficients(stack.selected).items()
    ]
    return create_small_table(
        spark, rows, "fold int, term string, coefficient double, n_train long"
    )


def stacking_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare out-of-fold SMAPE for the stack, its base models' average and the best base model."""
    scores = _read_complete_scores(spark, data_dir)
    stack = stacking.fit_stack(scores, SCORE_COLUMNS)
    best_model = stack.selected[0]
    comparison = scores.agg(
        count("*").alias("n_samples"),
        lit(best_model).alias("best_model"),
        stacking.score_smape(col(best_model)).alias("single_smape"),
        stacking.score_smape(average_columns(stack.selected)).alias("average_smape"),
        stacking.score_smape(stack.out_of_fold()).alias("stacked_smape"),
    )
    gain = col("average_smape") - col("stacked_smape")
    return comparison.withColumn("gain", gain).filter(lit(bool(stack.combiners)))


def holdout_stack_score(
    spark: SparkSession, data_dir: str, penalty: float = 1.0
) -> DataFrame:
    """Fit one ridge meta-model on all base models and evaluate it on a stratified 20% holdout.

    Returns the SMAPE of the meta-model and the simple average on the training and holdout sets.
    """
    scores = materialize(labelled(_read_complete_scores(spark, data_dir)))
    split_df = with_holdout(
        with_price_bins(scores, 10), "sample_id", stratum="price_bin"
    )
    split_df = materialize(split_df.withColumn("inputs", array(*SCORE_COLUMNS)))
    train_df = split_df.filter(~col("held_out"))
    meta_model = Ridge(penalty).solve(compute_gram_matrix(train_df, len(SCORE_COLUMNS)))
    return split_df.groupBy("held_out").agg(
        count("*").alias("n_samples"),
        stacking.score_smape(meta_model.predict(col("inputs"))).alias("stacked_smape"),
        stacking.score_smape(average_columns(SCORE_COLUMNS)).alias("average_smape"),
    )


def tune_blend_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, steps: int = 20
) -> DataFrame:
    """Find and save the base model blend weights that minimize log-scale SMAPE.

    Weights are multiples of 1 / ``steps``. ``single_loss`` is each model's standalone loss.
    """
    scores = labelled(_read_complete_scores(spark, data_dir, spread=True))
    result = search_blends(scores, SCORE_COLUMNS, steps)
    rows = []
    if result is not None:
        publish_model(result.best, resolve_job_folder(spark, output_dir))
        rows = [
            (name, weight, result.single_losses[name], result.loss, result.n_samples)
            for name, weight in result.best.weights.items()
        ]
    schema = "model string, weight double, single_loss double, blend_loss double, n_samples long"
    return create_small_table(spark, rows, schema)


def stacked_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test prices by applying the stack's meta-models to fold-averaged base scores."""
    stack = stacking.fit_stack(_read_complete_scores(spark, data_dir), SCORE_COLUMNS)
    prices = _average_test_scores(spark, data_dir).select(
        "sample_id", *price_or_default(price_from_score(stack.predict()))
    )
    return publish_submission(prices, resolve_job_folder(spark, output_dir))


def fold_average_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test prices from the unweighted mean of all models' fold-averaged scores."""
    model_scores = array_compact(array(*SCORE_COLUMNS))
    prices = _average_test_scores(spark, data_dir).select(
        "sample_id",
        size(model_scores).alias("n_models"),
        *price_or_default(price_from_score(array_mean(model_scores))),
    )
    return publish_submission(prices, resolve_job_folder(spark, output_dir)).drop(
        "is_fallback"
    )


def _read_scores_with_prices(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    prices = filter_valid_prices(read_table(spark, data_dir, "catalog_train")).select(
        "sample_id", "price"
    )
    return read_table(spark, data_dir, "oof_scores", spread).join(prices, "sample_id")


def _read_complete_scores(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    validity_checks = (
        valid_score_or_null(col(name)).isNotNull() for name in SCORE_COLUMNS
    )
    return _read_scores_with_prices(spark, data_dir, spread).filter(
        reduce(and_, validity_checks)
    )


def _average_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    averages = stacking.average_fold_scores(
        read_table(spark, data_dir, "test_scores"), SCORE_COLUMNS
    )
    products = read_table(spark, data_dir, "catalog_test").select("sample_id")
    return products.join(averages, "sample_id", "left")
