"""Ridge and elastic-net regression, with penalties that are independent of the data's variance.

Both depend on the data only through the Gram matrix of (1, features, label). It can be aggregated
across tasks and folds in a single pass, which leaves a features x features problem to solve.
When that matrix would be large, Spark ML finds the same minimum by iterating over the sparse rows.
That takes hundreds of passes, so ridge switches back to the Gram matrix once the data outgrows it.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, stddev_samp, zip_with

from shelfprice.functions.columns import array_sum, clip, constant_array
from shelfprice.functions.matrices import SparseRows, to_matrix
from shelfprice.models.examples import TrainingData
from shelfprice.models.inputs import dot, to_vector
from shelfprice.operators.array_sums import accumulate_over_batches, sum_over_batches
from shelfprice.session import materialize

log = logging.getLogger(__name__)

MAX_ONE_PASS_FEATURES = 1024

# Feature limit for solving sparse ridge from the Gram matrix, which takes 210 MB on the driver.
MAX_SPARSE_ONE_PASS_FEATURES = 5120

_PRODUCTS_PER_STEP = 1 << 16

# Dense multiplication is faster for features that are non-zero in at least this fraction of rows.
_DENSE_FEATURE_FRACTION = 0.05
_MAX_DENSE_FEATURES = 512


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. If ``bounds`` is set, ``score`` clips predictions to that range."""

    weights: list[float]
    intercept: float
    bounds: Sequence[float] | None = None

    def coefficients(self, feature_names: Sequence[str]) -> dict[str, float]:
        return dict(zip(feature_names, self.weights, strict=True)) | {
            "intercept": self.intercept
        }

    def predict(self, values: Column) -> Column:
        """Return the linear prediction for a dense feature array column."""
        terms = zip_with(
            values, constant_array(self.weights), lambda x, weight: x * weight
        )
        return array_sum(terms) + self.intercept

    def score(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        df = df.withColumn(
            output_col, dot(col(input_col), self.weights) + self.intercept
        )
        return (
            df.withColumn(output_col, clip(col(output_col), *self.bounds))
            if self.bounds
            else df
        )


@dataclass(frozen=True)
class Ridge:
    """Minimises the sum of squared errors + ``penalty`` * the sum of squared weights.

    The intercept is not penalised. With ``within_labels``, predictions are clipped to the range of
    the training labels. An iterative fit stops once the relative improvement in the objective
    falls below ``tolerance``.
    """

    penalty: float = 1.0
    within_labels: bool = False
    iterations: int = 2000
    tolerance: float = 1e-11

    def fit(self, data: TrainingData) -> LinearModel:
        return _fit(data, self)

    def fit_in_one_pass(self, data: TrainingData) -> LinearModel:
        """Fit on a large sparse dataset in a single pass, so that it need not be cached."""
        if data.width > MAX_SPARSE_ONE_PASS_FEATURES or self.penalty <= 0:
            raise ValueError(
                f"needs a penalty and at most {MAX_SPARSE_ONE_PASS_FEATURES} features"
            )
        return _fit_from_sparse_gram(data.rows, data.width, self.penalty)

    def penalties_per_row(self, n_rows: int) -> tuple[float, float]:
        """Return the L1 (|w|) and L2 (w^2 / 2) coefficients for a loss of half the MSE."""
        return 0.0, self.penalty / n_rows

    def solve(self, gram: np.ndarray) -> LinearModel:
        xtx, xty = _center_gram_matrix(gram)
        penalised = xtx + self.penalty * np.eye(len(xtx))
        # Rescale first: features may span many orders of magnitude, and large ones may be
        # nearly collinear.
        scales = np.sqrt(np.maximum(penalised.diagonal(), np.finfo(float).tiny))
        scaled_inverse = np.linalg.pinv(
            penalised / scales / scales[:, None], 1e-13, hermitian=True
        )
        return _with_intercept(scaled_inverse @ (xty / scales) / scales, gram)


@dataclass(frozen=True)
class ElasticNet:
    """Minimises half the mean squared error + ``penalty`` * a mix of |w| and w^2 / 2.

    Solved by coordinate descent, which sets the weights of dropped features to exactly 0.
    """

    penalty: float = 1.0
    l1_share: float = 0.5
    iterations: int = 2000
    within_labels: bool = False
    tolerance: float = 1e-11

    def fit(self, data: TrainingData) -> LinearModel:
        return _fit(data, self)

    def penalties_per_row(self, n_rows: int) -> tuple[float, float]:
        return self.penalty * self.l1_share, self.penalty * (1 - self.l1_share)

    def solve(self, gram: np.ndarray) -> LinearModel:
        covariance, residual_cov = (
            moment / gram[0, 0] for moment in _center_gram_matrix(gram)
        )
        l1, l2 = self.penalties_per_row(gram[0, 0])
        weights = np.zeros(len(covariance))
        has_variance = covariance.diagonal() > 0
        for _ in range(self.iterations):
            prev_weights = weights.copy()
            for j in np.flatnonzero(
                has_variance & ((weights != 0) | (np.abs(residual_cov) > l1))
            ):
                rho = residual_cov[j] + covariance[j, j] * weights[j]
                weight = (rho - min(max(rho, -l1), l1)) / (covariance[j, j] + l2)
                residual_cov -= covariance[j] * (weight - weights[j])
                weights[j] = weight
            if np.allclose(weights, prev_weights, rtol=1e-12, atol=1e-14):
                break
        return _with_intercept(weights, gram)


def compute_gram_matrix(df: DataFrame, width: int) -> np.ndarray:
    """Compute the Gram matrix of (1, the ``inputs`` array, ``label``)."""
    return compute_gram_matrices_by_fold(df.withColumn("fold", lit(0)), width, 1)[0]


def compute_gram_matrices_by_fold(
    df: DataFrame, width: int, n_folds: int
) -> np.ndarray:
    """Compute the Gram matrix of each ``fold`` in a single pass."""

    def compute_batch_grams(batch: pa.RecordBatch) -> np.ndarray:
        features = to_matrix(batch["inputs"], width)
        labels = batch["label"].to_numpy()
        fold_masks = batch["fold"].to_numpy() == np.arange(n_folds)[:, None]
        return np.stack(
            [_batch_gram_matrix(features[mask], labels[mask]) for mask in fold_masks]
        )

    shape = (n_folds, width + 2, width + 2)
    return sum_over_batches(
        df.select("inputs", "label", "fold"), compute_batch_grams, shape
    )


def _batch_gram_matrix(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    design = np.column_stack([np.ones(len(labels)), features, labels])
    return design.T @ design


def _fit(data: TrainingData, estimator: Ridge | ElasticNet) -> LinearModel:
    width = data.width

    def compute_batch_gram(batch: pa.RecordBatch) -> np.ndarray:
        features = np.zeros((len(batch), width))
        columns = batch["columns"]
        features[columns.value_parent_indices(), columns.flatten()] = batch[
            "values"
        ].flatten()
        return _batch_gram_matrix(features, batch["label"].to_numpy())

    if width <= MAX_ONE_PASS_FEATURES:
        flat_df = data.rows.select("inputs.*", "label")
        model = estimator.solve(
            sum_over_batches(flat_df, compute_batch_gram, (width + 2, width + 2))
        )
    elif n_tasks := _sparse_gram_task_count(data, estimator):
        model = _fit_from_sparse_gram(
            data.rows.coalesce(n_tasks), width, estimator.penalty
        )
    else:
        model = _fit_by_passes(data, estimator)
    if estimator.within_labels:
        return replace(
            model, bounds=[*data.rows.agg(F.min("label"), F.max("label")).first()]
        )
    return model


def _sparse_gram_task_count(data: TrainingData, estimator: Ridge | ElasticNet) -> int:
    """Return the number of tasks for the sparse Gram solver, or 0 to fit iteratively.

    Each task needs enough non-zero entries to justify its own triangular Gram matrix.
    """
    is_within_limit = data.width <= MAX_SPARSE_ONE_PASS_FEATURES
    if not (is_within_limit and isinstance(estimator, Ridge) and estimator.penalty > 0):
        return 0
    (n_entries,) = data.rows.agg(F.sum(size("inputs.columns"))).first()
    n_tasks = 4 * (n_entries or 0) // data.width**2
    n_cores = data.rows.sparkSession.sparkContext.defaultParallelism
    return (
        min(n_tasks, n_cores) if n_tasks >= 2 and n_entries > _PRODUCTS_PER_STEP else 0
    )


def _fit_from_sparse_gram(df: DataFrame, width: int, penalty: float) -> LinearModel:
    """Solve ridge exactly, in a single pass that multiplies only each row's non-zero entries."""
    # Packed upper triangle: the product of features i <= j is accumulated at offsets[i] + j.
    offsets = np.cumsum(np.arange(width, 0, -1)) - width
    packed_size = width * (width + 1) // 2

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        features = SparseRows.from_structs(batch["inputs"])
        labels = batch["label"].to_numpy()
        _add_sparse_products(acc, offsets, _add_dense_products(acc, offsets, features))
        for totals, factor in zip(
            acc[packed_size:].reshape(2, -1),
            (np.ones(len(labels)), labels),
            strict=True,
        ):
            totals[0] += factor.sum()
            totals[1:] += np.bincount(
                features.columns, features.values * factor[features.rows], width
            )

    gram = accumulate_over_batches(
        df.select("inputs", "label"), accumulate, (packed_size + 2 * width + 2,)
    )
    x_sums, xy_sums = gram[packed_size:].reshape(2, -1).copy()
    means = x_sums[1:] / x_sums[0]
    xtx = np.empty((width, width))
    for i, offset in enumerate(offsets):
        xtx[i, i:] = xtx[i:, i] = (
            gram[offset + i : offset + width] - x_sums[1 + i] * means[i:]
        )
        xtx[i, i] += penalty
    del gram
    weights = np.linalg.solve(xtx.T, xy_sums[1:] - xy_sums[0] * means)
    return LinearModel(
        weights.tolist(), float(xy_sums[0] / x_sums[0] - means @ weights)
    )


def _add_dense_products(
    gram: np.ndarray, offsets: np.ndarray, features: SparseRows
) -> SparseRows:
    """Accumulate all products involving a frequent feature, and return the remaining entries."""
    width = len(offsets)
    counts = np.bincount(features.columns, minlength=width)
    dense_ids = np.argsort(-counts, kind="stable")[:_MAX_DENSE_FEATURES]
    dense_ids = dense_ids[
        counts[dense_ids] >= _DENSE_FEATURE_FRACTION * features.height
    ]
    dense_index = np.full(width, -1, np.int32)
    dense_index[dense_ids] = range(len(dense_ids))
    is_frequent = dense_index.take(features.columns) >= 0
    frequent = features.only(is_frequent)
    rare = features.only(~is_frequent)

    dense = np.zeros((features.height, len(dense_ids)))
    dense[frequent.rows, dense_index.take(frequent.columns)] = frequent.values
    products = rare.transposed(width).times(dense)
    products[dense_ids] = np.triu(dense.T @ dense)
    for feature, column in zip(dense_ids, products.T, strict=True):
        gram[offsets[:feature] + feature] += column[:feature]
        gram[offsets[feature] + feature : offsets[feature] + width] += column[feature:]
    return rare


def _add_sparse_products(
    gram: np.ndarray, offsets: np.ndarray, features: SparseRows
) -> None:
    """Accumulate the pairwise products of each row's entries, batching rows of equal length."""
    indptr = features.bounds()
    lengths = np.diff(indptr)
    for length in np.unique(lengths[lengths > 0]):
        row_starts, (i, j) = indptr[:-1][lengths == length], np.triu_indices(length)
        step = max(1, _PRODUCTS_PER_STEP // len(i))
        for start in range(0, len(row_starts), step):
            entries = row_starts[start : start + step] + np.arange(length)[:, None]
            columns = features.columns[entries].astype(np.intp)
            values = features.values[entries]
            indices = offsets[columns].take(i, 0)
            products = values.take(i, 0)
            indices += columns.take(j, 0)
            products *= values.take(j, 0)
            np.add.at(gram, indices.ravel(), products.ravel())


def _fit_by_passes(data: TrainingData, estimator: Ridge | ElasticNet) -> LinearModel:
    # Checkpoint to truncate the lineage, or the full query plan is shipped on every iteration.
    features = to_vector("inputs", data.width).alias("features")
    train_df = materialize(data.rows.select(features, "label"))
    n_rows, label_std = train_df.agg(count("*"), stddev_samp("label")).first()
    l1, l2 = estimator.penalties_per_row(n_rows)
    # Spark divides the label by its standard deviation, weakening the L2 penalty by that factor.
    reg_param = l1 + l2 * (label_std or 1.0)
    model = LinearRegression(
        solver="l-bfgs",
        standardization=False,
        regParam=reg_param,
        elasticNetParam=l1 / reg_param if reg_param else 0.0,
        maxIter=estimator.iterations,
        tol=estimator.tolerance,
    ).fit(train_df)
    log.info("the linear model took %d iterations", model.summary.totalIterations)
    return LinearModel(model.coefficients.toArray().tolist(), model.intercept)


def _center_gram_matrix(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return X^T X and X^T y for the mean-centred features and label."""
    if gram[0, 0] == 0:
        raise ValueError("there are no rows to train on")
    scatter = gram[1:, 1:] - np.outer(gram[0, 1:], gram[0, 1:]) / gram[0, 0]
    return scatter[:-1, :-1], scatter[:-1, -1]


def _with_intercept(weights: np.ndarray, gram: np.ndarray) -> LinearModel:
    means = gram[0, 1:] / gram[0, 0]
    return LinearModel(weights.tolist(), float(means[-1] - means[:-1] @ weights))
