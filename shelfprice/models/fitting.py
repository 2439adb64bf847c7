"""Fitting features and learners together, on the full dataset or per cross-validation fold."""

from collections.abc import Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfprice.models.blocks import Block
from shelfprice.models.examples import (
    FOREST_ROWS_PER_TASK,
    TrainingData,
    forest_task_count,
    cache_deterministic_layout,
    training_tasks,
)
from shelfprice.models.trees import Boosted, BoostedTrees, RandomForest, fit_boosters
from shelfprice.session import (
    MAX_CONCURRENT_JOBS,
    run_concurrently,
    materialize,
    task_slots,
)


class Model(Protocol):
    def score(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add the prediction for the sparse features in ``input_col`` as ``output_col``."""


class Learner(Protocol):
    def fit(self, data: TrainingData) -> Model:
        """Train a model to predict the label from the inputs."""


@dataclass(frozen=True)
class Predictor:
    """Fitted features and the named models that were trained on them."""

    features: Block
    models: Mapping[str, Model]

    def score(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Add one prediction column per model, named after the model plus ``suffix``."""
        df = self.features.add(df, "inputs")
        for name, model in self.models.items():
            df = model.score(df, "inputs", name + suffix)
        return df.drop("inputs")

    def only(self, names: Sequence[str]) -> "Predictor":
        return Predictor(self.features, {name: self.models[name] for name in names})


@dataclass(frozen=True)
class TrainingSpec:
    """A feature block and the named learners to train on it. ``key`` must be unique per row."""

    features: Block
    learners: Mapping[str, Learner]
    key: str = "sample_id"

    def fit(self, df: DataFrame) -> Predictor:
        return self._fit_without(df, [None])[0]

    def fit_folds(self, df: DataFrame, n_folds: int) -> list[Predictor]:
        """Fit one predictor per ``fold``, holding that fold out from its features and models."""
        return self._fit_without(df, range(n_folds))

    def fit_folds_and_all(
        self, df: DataFrame, n_folds: int
    ) -> tuple[list[Predictor], Predictor]:
        """Return the per-fold predictors and a final predictor fitted on all rows."""
        final, *by_fold = self._fit_without(df, [None, *range(n_folds)])
        return by_fold, final

    def fit_folds_and_longest(
        self, df: DataFrame, n_folds: int
    ) -> tuple[list[Predictor], Predictor]:
        """Fit per-fold predictors, and one on all rows using each booster's maximum fold rounds.

        If the cluster has capacity, the final predictor trains concurrently with the folds and is
        truncated to those round counts once they finish.
        """
        spark, n_rows = df.sparkSession, df.count()
        n_tasks, max_fits = self._tasks_and_fits_at_once(spark, n_rows)
        has_capacity = max_fits > n_folds
        max_rounds = Future()

        def fit_fold(fold: int) -> Predictor:
            return self._fit_one(
                cached_df, n_rows, fold, max_fits, min(max_fits, n_folds + 1)
            )

        def fit_folds() -> list[Predictor]:
            try:
                by_fold = run_concurrently(spark, fit_fold, range(n_folds), max_fits)
            except BaseException as error:
                max_rounds.set_exception(error)
                raise
            max_rounds.set_result(
                [max(rounds) for rounds in boosting_rounds(by_fold).values()]
            )
            return by_fold

        def fit_final() -> Predictor:
            n_concurrent = n_folds + 1 if has_capacity else 1
            return self._fit_one(
                cached_df, n_rows, None, max_fits, n_concurrent, max_rounds
            )

        with cache_deterministic_layout(df, self.key, n_tasks) as cached_df:
            fits = (fit_folds, fit_final)
            by_fold, final = run_concurrently(
                spark, lambda fit: fit(), fits, 2 if has_capacity else 1
            )
        return by_fold, final

    def _fit_without(
        self, df: DataFrame, holdout_folds: Sequence[int | None]
    ) -> list[Predictor]:
        spark, n_rows = df.sparkSession, df.count()
        n_tasks, max_fits = self._tasks_and_fits_at_once(spark, n_rows)

        def fit_fold(fold: int | None) -> Predictor:
            return self._fit_one(
                cached_df, n_rows, fold, max_fits, min(max_fits, len(holdout_folds))
            )

        with cache_deterministic_layout(df, self.key, n_tasks) as cached_df:
            return run_concurrently(spark, fit_fold, holdout_folds, max_fits)

    def _fit_one(
        self,
        cached_df: DataFrame,
        n_rows: int,
        fold: int | None,
        max_fits: int,
        n_concurrent: int,
        rounds: Future[list[int]] | None = None,
    ) -> Predictor:
        """Fit a predictor with ``fold`` held out.

        It is one of ``n_concurrent`` predictors sharing a budget of ``max_fits`` concurrent fits.
        """
        is_holdout = lit(False) if fold is None else col("fold") == fold
        features = self.features.fit(cached_df.filter(~is_holdout))
        inputs_df = features.add(cached_df, "inputs")
        inputs_df = inputs_df.select("inputs", "label", is_holdout.alias("left_out"))
        # Stateless features are computed directly from the cached rows shared by all folds.
        inputs_df = inputs_df if features is self.features else materialize(inputs_df)
        train_df = inputs_df.filter("NOT left_out")
        validation_df = inputs_df.filter("left_out")
        if not features.width or train_df.isEmpty():
            raise ValueError(
                f"cannot train on {n_rows} rows of {features.width} features"
            )

        boosted = [
            name
            for name, learner in self.learners.items()
            if isinstance(learner, BoostedTrees)
        ]
        groups = [boosted] if boosted else []
        groups += [[name] for name in self.learners if name not in boosted]
        fits_per_fold = max(min(max_fits // n_concurrent, len(groups)), 1)
        validation_df = None if fold is None else validation_df
        data = TrainingData(
            features.width, train_df, validation_df, fits_per_fold * n_concurrent
        )

        def fit_group(names: list[str]) -> list[Model]:
            learners = [self.learners[name] for name in names]
            if names is not boosted:
                return [learner.fit(data) for learner in learners]
            # Boosters that wait for the folds' round counts can then use the whole cluster.
            concurrency = max_fits if rounds else max_fits // n_concurrent
            return fit_boosters(learners, data, concurrency, rounds)

        fitted = run_concurrently(
            cached_df.sparkSession, fit_group, groups, fits_per_fold
        )
        models = dict(zip(chain(*groups), chain(*fitted), strict=True))
        return Predictor(features, {name: models[name] for name in self.learners})

    def _tasks_and_fits_at_once(
        self, spark: SparkSession, n_rows: int
    ) -> tuple[int, int]:
        # Once a single fit saturates the cluster, running more than two only adds cache pressure.
        if not all(
            isinstance(learner, RandomForest) for learner in self.learners.values()
        ):
            n_tasks = training_tasks(n_rows)
            return n_tasks, 2 if n_tasks >= task_slots(spark) else MAX_CONCURRENT_JOBS
        # Each forest caches its rows in dense form, so budget two tasks' worth of rows per core.
        row_budget = 2 * FOREST_ROWS_PER_TASK * spark.sparkContext.defaultParallelism
        return forest_task_count(n_rows), min(
            max(2, row_budget // max(n_rows, 1)), MAX_CONCURRENT_JOBS
        )


def out_of_fold(
    by_fold: Sequence[Predictor], df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols``, ``fold`` and each model's out-of-fold prediction."""

    def score_fold(fold: int) -> DataFrame:
        scored_df = by_fold[fold].score(df.filter(col("fold") == fold))
        return materialize(scored_df.select(*keep_cols, "fold", *by_fold[fold].models))

    return reduce(
        DataFrame.union,
        run_concurrently(df.sparkSession, score_fold, range(len(by_fold))),
    )


def average_over_folds(
    by_fold: Sequence[Predictor], df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and each model's mean prediction across folds, in a single pass."""
    scored_df = df
    suffixes = [f"_{fold}" for fold in range(len(by_fold))]
    for predictor, suffix in zip(by_fold, suffixes, strict=True):
        scored_df = predictor.score(scored_df, suffix)
    means = [
        average_columns([name + suffix for suffix in suffixes]).alias(name)
        for name in by_fold[0].models
    ]
    return scored_df.select(*keep_cols, *means)


def boosting_rounds(by_fold: Sequence[Predictor]) -> dict[str, list[int]]:
    """Return the number of boosting rounds per fold for each boosted model."""
    boosted = [
        name for name, model in by_fold[0].models.items() if isinstance(model, Boosted)
    ]
    return {
        name: [predictor.models[name].rounds for predictor in by_fold]
        for name in boosted
    }


def average_columns(columns: Sequence[str]) -> Column:
    """Return the unweighted mean of the given score columns."""
    return sum(map(col, columns)) / len(columns)


def evaluate_folds(
    scored_df: DataFrame, metric: Column
) -> tuple[dict[int, float], float]:
    """Compute the aggregate ``metric`` per ``fold`` and overall."""
    results = dict(scored_df.rollup("fold").agg(metric).collect())
    overall = results.pop(None)
    return dict(sorted(results.items())), overall
