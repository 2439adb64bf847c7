"""Model selection and stacking based on out-of-fold predictions.

The scores DataFrame has ``fold``, the actual ``price`` and one column per base model containing its
prediction of ln(1 + price).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from statistics import fmean

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    expm1,
    expr,
    lit,
    row_number,
    stddev_pop,
    when,
)

from shelfprice.functions import metrics
from shelfprice.functions.columns import constant_array
from shelfprice.functions.prices import valid_score_or_null
from shelfprice.models.linear import LinearModel, Ridge
from shelfprice.session import collect_small

STACK_SIZE = 3


@dataclass(frozen=True)
class Combiner:
    """A linear blend of the selected scores, fitted on the ``n_train`` rows outside ``fold``."""

    fold: int
    n_train: int
    model: LinearModel


@dataclass(frozen=True)
class Stack:
    """Per-fold SMAPE of each base model, the top models by rank, and one meta-model per fold."""

    fold_smapes: dict[str, list[float]]
    selected: list[str]
    combiners: list[Combiner]

    def out_of_fold(self) -> Column:
        """Score each row with the meta-model that was not trained on its ``fold``."""
        scores = array(*self.selected)
        fold_predictions = [
            when(col("fold") == meta_model.fold, meta_model.model.predict(scores))
            for meta_model in self.combiners
        ]
        return coalesce(*fold_predictions, lit(None).cast("double"))

    def mean_combiner(self) -> LinearModel | None:
        """Average the meta-models into a single linear model, or return None if there are none."""
        if not self.combiners:
            return None
        models = [meta_model.model for meta_model in self.combiners]
        weights = np.mean([model.weights for model in models], axis=0).tolist()
        return LinearModel(weights, fmean(model.intercept for model in models))

    def predict(self) -> Column:
        """Return the averaged meta-model's prediction, or null if there are no meta-models."""
        avg_model = self.mean_combiner()
        return (
            avg_model.predict(array(*self.selected))
            if avg_model
            else lit(None).cast("double")
        )


def score_smape(score: Column) -> Column:
    """Compute the floored SMAPE of log-scale scores against ``price``."""
    return metrics.smape_floor(expm1(score), col("price"))


def compute_fold_errors(scores_df: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Compute the count, SMAPE and MAE of valid scores per ``model`` and ``fold``."""
    score = col("score")
    return (
        scores_df.unpivot(["fold", "price"], list(model_names), "model", "score")
        .filter(valid_score_or_null(score).isNotNull())
        .groupBy("model", "fold")
        .agg(
            count("*").alias("n_samples"),
            score_smape(score).alias("smape"),
            metrics.mae(expm1(score), col("price")).alias("mae"),
        )
    )


def rank_models_by_error(
    errors_df: DataFrame, model_names: Sequence[str], top_k: int = STACK_SIZE
) -> DataFrame:
    """Rank models by mean SMAPE from ``compute_fold_errors``; ties follow ``model_names`` order."""
    summary_df = errors_df.groupBy("model").agg(
        count("*").cast("int").alias("n_folds"),
        avg("smape").alias("mean_smape"),
        stddev_pop("smape").alias("std_smape"),
    )
    input_order = array_position(constant_array(model_names, "string"), col("model"))
    # An unpartitioned window is safe here: there is only one row per model.
    rank = row_number().over(
        Window.orderBy(metrics.round_for_ranking(col("mean_smape")), input_order)
    )
    return summary_df.withColumn("place", rank).withColumn(
        "selected", col("place") <= top_k
    )


def fit_stack(
    scores_df: DataFrame,
    model_names: Sequence[str],
    top_k: int = STACK_SIZE,
    penalty: float = 1.0,
) -> Stack:
    """Select the ``top_k`` models and fit a ridge meta-model per fold, in a single aggregation.

    Scores must not be missing. With fewer than two folds, no meta-models are fitted.
    """
    terms = ["1D", *(f"`{name}`" for name in model_names), "log1p(price)"]
    gram_sql = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    smapes = array(*(score_smape(col(name)) for name in model_names))
    summary_df = scores_df.groupBy("fold").agg(
        smapes.alias("smapes"), expr(f"array({gram_sql}) AS sums")
    )
    fold_stats = sorted(collect_small(summary_df, "folds"))

    fold_smapes = {
        name: [row.smapes[i] for row in fold_stats]
        for i, name in enumerate(model_names)
    }
    ranked = sorted(
        model_names,
        key=lambda name: round(sum(fold_smapes[name]), metrics.TIE_DECIMALS),
    )
    selected = ranked[:top_k]
    if len(fold_stats) < 2:
        return Stack(fold_smapes, selected, [])

    term_indices = [
        0,
        *(1 + model_names.index(name) for name in selected),
        len(terms) - 1,
    ]
    fold_grams = [
        _build_symmetric_matrix(row.sums, len(terms))[
            np.ix_(term_indices, term_indices)
        ]
        for row in fold_stats
    ]
    train_grams = np.sum(fold_grams, axis=0) - fold_grams
    meta_models = [
        Combiner(row.fold, int(gram[0, 0]), Ridge(penalty).solve(gram))
        for row, gram in zip(fold_stats, train_grams, strict=True)
    ]
    return Stack(fold_smapes, selected, meta_models)


def average_fold_scores(
    fold_scores_df: DataFrame, model_names: Sequence[str]
) -> DataFrame:
    """Deduplicate by product and fold, then average each model's valid scores per product."""
    deduplicated_df = fold_scores_df.select(
        "sample_id", "fold", *model_names
    ).dropDuplicates(["sample_id", "fold"])
    means = [avg(valid_score_or_null(col(name))).alias(name) for name in model_names]
    return deduplicated_df.groupBy("sample_id").agg(*means)


def _build_symmetric_matrix(upper_triangle: list[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T
