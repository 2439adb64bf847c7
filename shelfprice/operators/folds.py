"""Deterministic quantile bins, cross-validation folds and holdout splits."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from shelfprice.functions.columns import constant_array
from shelfprice.operators.quantiles import quantiles, compute_vector_quantiles
from shelfprice.operators.ranking import with_shuffled_position
from shelfprice.session import SEED

NUM_FOLDS = 5
HOLDOUT_FRACTION = 0.2


def compute_quantile_edges(df: DataFrame, value: Column, n_bins: int) -> list[float]:
    """Return the distinct edges of ``n_bins`` equal-frequency bins, from minimum to maximum."""
    result = quantiles(df, value, [i / n_bins for i in range(n_bins + 1)])
    return sorted(set(result.values)) if result.count else []


def assign_bin(value: Column, edges: Sequence[float]) -> Column:
    """Return the zero-based bin of ``value``. Bins are right-inclusive, so ties share a bin."""
    return sum(((value > edge).cast("int") for edge in edges[1:-1]), lit(0))


def with_price_bins(df: DataFrame, n_bins: int, price_col: str = "price") -> DataFrame:
    """Add ``price_bin``, the quantile bin of ``price_col``."""
    return df.withColumn(
        "price_bin",
        assign_bin(col(price_col), compute_quantile_edges(df, col(price_col), n_bins)),
    )


def choose_num_folds(n_rows: int) -> int:
    """Use five folds, reducing to as few as two if a fold would have fewer than 50 rows."""
    return min(NUM_FOLDS, max(2, n_rows // 50))


def with_folds(
    df: DataFrame,
    key_col: str,
    n_folds: int = NUM_FOLDS,
    stratum: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add a random ``fold``. Fold sizes differ by at most 1, within each stratum if given."""
    indexed_df = with_shuffled_position(df, key_col, stratum, seed)
    return indexed_df.select(
        *df.columns, (col("position") % n_folds).cast("int").alias("fold")
    )


def assign_fold_by_hash(
    df: DataFrame,
    key_col: str,
    n_folds: int = NUM_FOLDS,
    edges: Sequence[float] = (),
    seed: int = SEED,
) -> Column:
    """Return a random fold assignment that avoids shuffling wide rows.

    Rows are bucketed by the exact quantiles of the key's hash, which only requires reading the key
    and ``label``. Fold sizes differ by at most 1, within each label bin if ``edges`` is given.
    Fold 0 is never smaller than any other fold.
    """
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key_col), 11) / 2**53
    stratum = assign_bin(col("label"), edges)
    n_strata = max(len(edges) - 1, 1)
    hash_by_stratum = array(*(when(stratum == i, key_hash) for i in range(n_strata)))
    stratum_quantiles = compute_vector_quantiles(
        df, hash_by_stratum, n_strata, [i / n_folds for i in range(1, n_folds)]
    )
    boundaries = constant_array(
        [result.values for result in stratum_quantiles], "array<double>"
    )
    return size(F.filter(boundaries[stratum], lambda boundary: key_hash > boundary))


def with_holdout(
    df: DataFrame,
    key_col: str,
    fraction: float = HOLDOUT_FRACTION,
    stratum: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add ``held_out``, true for ``fraction`` of the rows (rounded up), per stratum if given."""
    ratio = Fraction(fraction).limit_denominator(10_000)
    is_held_out = (
        col("position") * ratio.denominator < col("group_size") * ratio.numerator
    )
    indexed_df = with_shuffled_position(df, key_col, stratum, seed)
    return indexed_df.select(*df.columns, is_held_out.alias("held_out"))
