"""Gradient-boosted trees and random forests on Spark ML, with sparse boosting for large inputs."""

import math
from collections.abc import Sequence
from concurrent.futures import Future
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, size, var_pop

from shelfprice.models.examples import TrainingData
from shelfprice.models.inputs import select_features, to_vector
from shelfprice.models.sparse_boosting import (
    MIN_SPLIT_GAIN,
    SparseBoostedModel,
    EarlyStopFn,
    train_booster,
    train_boosters_jointly,
)
from shelfprice.session import SEED, run_concurrently, materialize

# Spark grows trees level-wise; this depth is the closest match to a limit of 31 leaves.
DEPTH_FOR_31_LEAVES = 5

# Maximum size (rows x features) for boosting with Spark ML. It has lower startup overhead per
# pass, but scans every feature of every row, including zeros.
DENSE_CELLS = 1 << 24

_PILOT_TREES = 5


@dataclass(frozen=True)
class Splittable:
    """The feature indices (``columns``), out of ``width`` inputs, that a tree can split on.

    Every split puts all zeros on one side, so a feature with fewer non-zero rows than the minimum
    leaf size can never be chosen. Dropping such features shrinks the dense rows Spark trains on.
    """

    columns: Sequence[int]
    width: int

    @classmethod
    def find(cls, data: TrainingData, min_leaf: int) -> "Splittable":
        feature_counts_df = (
            data.rows.select(explode("inputs.columns")).groupBy("col").count()
        )
        columns = (
            feature_counts_df.filter(col("count") >= min_leaf)
            .toArrow()["col"]
            .to_pylist()
        )
        return cls(sorted(columns) or [0], data.width)

    def with_features(self, df: DataFrame, input_col: str = "inputs") -> DataFrame:
        features_df = df.withColumn(
            "features", select_features(col(input_col), self.columns, self.width)
        )
        return features_df.withColumn(
            "features", to_vector("features", len(self.columns))
        )

    def vectors(self, df: DataFrame) -> DataFrame:
        return self.with_features(df).select("features", "label")

    def stored_vectors(self, df: DataFrame) -> DataFrame:
        """Materialize the vectors so their lineage is not serialized for every tree level."""
        return materialize(self.vectors(df))


@dataclass(frozen=True)
class BoostedModel:
    splittable: Splittable
    ensemble: GBTRegressionModel

    @property
    def rounds(self) -> int:
        return self.ensemble.getNumTrees

    def score(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        scored_df = self.ensemble.transform(
            self.splittable.with_features(df, input_col)
        )
        return scored_df.drop("features").withColumnRenamed("prediction", output_col)

    def importances(self) -> list[float]:
        """Return each feature's share of the total split gain; all zeros if there are no splits."""
        importances = self.ensemble.featureImportances.toArray().tolist()
        importance_by_column = dict(
            zip(self.splittable.columns, importances, strict=True)
        )
        return [
            importance_by_column.get(column, 0.0)
            for column in range(self.splittable.width)
        ]

    def learning_curve(self, df: DataFrame) -> list[float]:
        """Compute the RMSE on ``df`` after each boosting round, in a single pass."""
        errors = self.ensemble.evaluateEachIteration(
            self.splittable.vectors(df), "squared"
        )
        return [math.sqrt(error) for error in errors]

    def after(self, rounds: int) -> "BoostedModel":
        """Truncate the model to its first ``rounds`` trees, using a JVM-only constructor."""
        java_model = self.ensemble._java_obj
        truncated_model = GBTRegressionModel._new_java_obj(
            "org.apache.spark.ml.regression.GBTRegressionModel",
            self.ensemble.uid,
            java_model.trees()[:rounds],
            java_model.treeWeights()[:rounds],
            self.ensemble.numFeatures,
        )
        return replace(self, ensemble=GBTRegressionModel(truncated_model))


Boosted = BoostedModel | SparseBoostedModel


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient boosting with squared error loss, for at most ``trees`` rounds.

    Spark initializes with one full-weight tree instead of the label mean. Each later tree is fitted
    to the residuals and scaled by the learning rate ``rate``.

    With ``stop_early`` and a validation set, training stops just before the validation error first
    increases. With ``patience``, it instead keeps the best round once that many later rounds fail
    to improve on it. Spark ML supports neither patience nor warm starts, so in that case it trains
    all ``trees`` once and the model is truncated afterwards.

    Above ``DENSE_CELLS``, ``sparse_boosting`` applies the same rules with its own random sampling.
    """

    trees: int
    rate: float = 0.05
    depth: int = DEPTH_FOR_31_LEAVES
    min_leaf: int = 20
    row_share: float = 0.8
    feature_share: float = 0.8
    bins: int = 32
    stop_early: bool = False
    patience: int | None = None
    seed: int = SEED

    def fit(self, data: TrainingData) -> Boosted:
        if data.validation is None or data.validation.isEmpty():
            return self._grow(data)
        if self.patience is None:
            return self._grow(data, watch=self.stop_early)
        model, errors = self.grow_until_stale(data)
        return model.after(find_best_num_trees(errors))

    def grow_until_stale(self, data: TrainingData) -> tuple[Boosted, list[float]]:
        """Train until patience runs out; return the model and its validation error per round."""
        if splittable := self._small_enough(data):
            model = self._grow_dense(data, splittable)
            errors = model.learning_curve(data.validation)
        else:
            model, errors = train_booster(data, self, self._stop())
        stop_round = stopping_length(errors, self.patience) or len(errors)
        return model.after(stop_round), errors[:stop_round]

    def _small_enough(self, data: TrainingData) -> Splittable | None:
        """Return the features for Spark ML, or None if the dense matrix would be too large."""
        n_rows, n_entries = data.rows.agg(
            count("*"), F.sum(size("inputs.columns"))
        ).first()
        # Lower bound on the dense size: each dropped feature has fewer than min_leaf entries.
        if (n_entries or 0) - data.width * self.min_leaf > DENSE_CELLS:
            return None
        splittable = Splittable.find(data, self.min_leaf)
        return splittable if n_rows * len(splittable.columns) <= DENSE_CELLS else None

    def _grow(self, data: TrainingData, watch: bool = False) -> Boosted:
        if splittable := self._small_enough(data):
            return self._grow_dense(data, splittable, watch)
        return self._at_best(
            *train_booster(data, self, self._stop() if watch else None)
        )

    def _stop(self) -> EarlyStopFn | None:
        if self.patience is not None:
            return partial(stopping_length, patience=self.patience)
        return _find_first_error_increase if self.stop_early else None

    def _at_best(self, model: Boosted, errors: list[float]) -> Boosted:
        """Truncate the model to its best round before early stopping, if it was validated."""
        return (
            model.after(find_best_num_trees(errors[: self._stop()(errors)]))
            if errors
            else model
        )

    def _grow_dense(
        self, data: TrainingData, splittable: Splittable, watch: bool = False
    ) -> BoostedModel:
        booster = GBTRegressor(
            maxIter=self.trees,
            # Spark steps along the gradient of the squared error, which is twice the residual.
            stepSize=self.rate / 2,
            maxDepth=self.depth,
            maxBins=self.bins,
            minInstancesPerNode=self.min_leaf,
            minInfoGain=MIN_SPLIT_GAIN,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            validationTol=0.0,
            seed=self.seed,
        )
        vectors_df = splittable.stored_vectors(data.rows)
        if watch:
            validation_df = splittable.stored_vectors(data.validation)
            validation_df = validation_df.withColumn("watched", lit(True))
            vectors_df = vectors_df.withColumn("watched", lit(False)).union(
                validation_df
            )
            booster.setValidationIndicatorCol("watched")
        return BoostedModel(splittable, booster.fit(vectors_df))


def fit_boosters(
    boosters: Sequence[BoostedTrees],
    data: TrainingData,
    parallelism: int = 1,
    round_limits: Future[list[int]] | None = None,
) -> list[Boosted]:
    """Fit each booster as its ``fit`` would, optionally capped at the lower ``round_limits``.

    On large inputs, the boosters share each pass over the data and start before the limits resolve.
    Spark ML supports neither, so it waits for the limits and fits ``parallelism`` models at a time.
    """
    boosters_by_leaf_size = {booster.min_leaf: booster for booster in boosters}.values()
    if len(boosters) < 2 or any(
        booster._small_enough(data) for booster in boosters_by_leaf_size
    ):
        if round_limits:
            boosters = [
                replace(b, trees=n)
                for b, n in zip(boosters, round_limits.result(), strict=True)
            ]
        spark = data.rows.sparkSession
        return run_concurrently(
            spark, lambda booster: booster.fit(data), boosters, parallelism
        )
    has_validation = data.validation is not None and not data.validation.isEmpty()
    learners = [
        (booster, booster._stop() if has_validation else None) for booster in boosters
    ]
    results = train_boosters_jointly(data, learners, round_limits)
    max_rounds = (
        round_limits.result()
        if round_limits
        else [booster.trees for booster in boosters]
    )
    return [
        booster._at_best(model.after(limit), errors[:limit])
        for booster, (model, errors), limit in zip(
            boosters, results, max_rounds, strict=True
        )
    ]


@dataclass(frozen=True)
class ForestModel:
    """An ensemble that averages over all trees of independently trained forests."""

    splittable: Splittable
    forests: Sequence[RandomForestRegressionModel]

    @property
    def trees(self) -> int:
        return sum(forest.getNumTrees for forest in self.forests)

    def score(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        df = self.splittable.with_features(df, input_col).withColumn(
            output_col, lit(0.0)
        )
        for forest in self.forests:
            weighted_prediction = col("prediction") * (forest.getNumTrees / self.trees)
            df = forest.transform(df).withColumn(
                output_col, col(output_col) + weighted_prediction
            )
            df = df.drop("prediction")
        return df.drop("features")


@dataclass(frozen=True)
class RandomForest:
    """A random forest that trains as many trees as needed to converge, up to ``trees``.

    Adding trees only averages out the between-tree variance, which is estimated from two small
    pilot forests. Trees are added until the remaining variance (the most an infinite forest could
    still gain) is ``tolerance`` times the label variance. A tolerance of 0 trains all trees.
    """

    trees: int
    depth: int = 15
    min_leaf: int = 2
    feature_share: float = 1 / 3
    bins: int = 32
    tolerance: float = 0.01
    histogram_mb: int = 128
    seed: int = SEED

    def fit(self, data: TrainingData) -> ForestModel:
        splittable = Splittable.find(data, self.min_leaf)
        vectors_df = splittable.stored_vectors(data.rows)
        if self.trees <= 2 * _PILOT_TREES or not self.tolerance:
            return ForestModel(splittable, [self._grow(vectors_df, self.trees, 0)])
        forests = [
            self._grow(vectors_df, _PILOT_TREES, forest_index)
            for forest_index in range(2)
        ]
        remaining_trees = self._trees_needed(vectors_df, *forests) - 2 * _PILOT_TREES
        if remaining_trees > 0:
            forests.append(self._grow(vectors_df, remaining_trees, 2))
        return ForestModel(splittable, forests)

    def _trees_needed(
        self,
        vectors_df: DataFrame,
        one: RandomForestRegressionModel,
        two: RandomForestRegressionModel,
    ) -> int:
        predictions_df = two.transform(
            one.transform(vectors_df).withColumnRenamed("prediction", "other")
        )
        diff = col("prediction") - col("other")
        tree_variance, label_variance = predictions_df.agg(
            avg(diff * diff) * _PILOT_TREES / 2, var_pop("label")
        ).first()
        return (
            math.ceil(
                min(tree_variance / (self.tolerance * label_variance), self.trees)
            )
            if label_variance
            else 0
        )

    def _grow(
        self, vectors_df: DataFrame, trees: int, number: int
    ) -> RandomForestRegressionModel:
        return RandomForestRegressor(
            numTrees=trees,
            maxDepth=self.depth,
            maxBins=self.bins,
            minInstancesPerNode=self.min_leaf,
            minInfoGain=MIN_SPLIT_GAIN,
            featureSubsetStrategy=str(float(self.feature_share)),
            maxMemoryInMB=self.histogram_mb,
            # Avoid sending the partially built trees to every task on each pass.
            cacheNodeIds=True,
            # Spark adds the partition index to the seed, so seeds must be spaced far apart.
            seed=self.seed + (number << 28),
        ).fit(vectors_df)


def find_best_num_trees(errors: list[float]) -> int:
    """Return the smallest number of trees that achieves the lowest error."""
    return errors.index(min(errors)) + 1


def _find_first_error_increase(errors: list[float]) -> int | None:
    """Return the number of trees before the error first increases, or None if it never does."""
    error_pairs = enumerate(pairwise(errors), start=1)
    return next(
        (n_trees for n_trees, (previous, current) in error_pairs if current > previous),
        None,
    )


def stopping_length(errors: list[float], patience: int) -> int | None:
    """Return the tree count once ``patience`` consecutive rounds fail to improve, else None."""
    best_index = 0
    for index, error in enumerate(errors):
        if error < errors[best_index]:
            best_index = index
        if index - best_index == patience:
            return index + 1
    return None
