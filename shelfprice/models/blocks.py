"""Feature blocks: specifications of model inputs that can be fitted, combined and saved.

``fit`` returns a fitted copy, so one specification can be reused for every fold. Blocks produce
sparse inputs, so the cost of a row depends on its stored entries rather than the block's width.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    log1p,
    signum,
    size,
    transform,
)

from shelfprice.functions.columns import constant_array, finite_or_null, record
from shelfprice.functions.matrices import SparseRows
from shelfprice.models.inputs import from_dense
from shelfprice.operators import encoding, scaling
from shelfprice.operators.scaling import Imputer, Scaler
from shelfprice.operators.tfidf import TermRules, Vocabulary, fit_vocabulary
from shelfprice.session import cached


class Block(Protocol):
    @property
    def width(self) -> int:
        """The number of features, once fitted."""

    def fit(self, df: DataFrame) -> "Block":
        """Return a block fitted on the training data."""

    def add(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's features as ``output_col``, in the sparse ``models.inputs`` format."""


class Dense:
    """Base class for blocks in which every row has a value for every feature."""

    def fit(self, df: DataFrame) -> "Dense":
        return self

    def values(self) -> Column:
        """Return a row's features as an array of doubles."""
        raise NotImplementedError

    def add(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, from_dense(self.values(), self.width))


@dataclass(frozen=True)
class Numbers(Dense):
    """Passes numeric columns through as features."""

    columns: Sequence[str]

    @property
    def width(self) -> int:
        return len(self.columns)

    def values(self) -> Column:
        return array(*self.columns).cast("array<double>")


@dataclass(frozen=True)
class Vector(Dense):
    """Passes an array column through as features."""

    column: str
    width: int

    def values(self) -> Column:
        return col(self.column).cast("array<double>")


@dataclass(frozen=True)
class Terms:
    """Computes TF-IDF weights for a column of tokens, with one feature per vocabulary term."""

    column: str
    rules: TermRules
    vocabulary: Vocabulary | None = None

    @property
    def width(self) -> int:
        return len(self.vocabulary.terms)

    def fit(self, df: DataFrame) -> "Terms":
        return replace(
            self, vocabulary=fit_vocabulary(df, col(self.column), self.rules)
        )

    def add(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(
            output_col, self.vocabulary.sparse_vectors(col(self.column))
        )


@dataclass(frozen=True, eq=False)
class Levels:
    """One-hot encodes string columns using a lookup table of category indices.

    Null maps to the category "unknown". Categories not seen in training encode as all zeros.
    """

    columns: Sequence[str]
    slots: DataFrame | None = None
    width: int = 0

    def fit(self, df: DataFrame) -> "Levels":
        lookup_df = encoding.fit_one_hot_indices(df, self.columns)
        return Levels(self.columns, lookup_df, lookup_df.count())

    def add(self, df: DataFrame, output_col: str) -> DataFrame:
        index_cols = [f"{column}_slot" for column in self.columns]
        indices = array_compact(array(*index_cols).cast("array<int>"))
        inputs = record(columns=indices, values=array_repeat(lit(1.0), size(indices)))
        indexed_df = encoding.apply_one_hot_indices(df, self.slots, self.columns)
        return indexed_df.withColumn(output_col, inputs).drop(*index_cols)


@dataclass(frozen=True)
class MedianFilled(Dense):
    """Imputes a block's null and non-finite values with the training median."""

    block: Dense
    imputer: Imputer | None = None

    @property
    def width(self) -> int:
        return self.block.width

    def fit(self, df: DataFrame) -> "MedianFilled":
        block = self.block.fit(df)
        return MedianFilled(
            block, scaling.fit_median_imputer(df, block.values(), block.width)
        )

    def values(self) -> Column:
        return self.imputer.apply(self.block.values())


@dataclass(frozen=True)
class Scaled(Dense):
    """Scales a block by median and interquartile range, or by mean and standard deviation."""

    block: Dense
    robust: bool = True
    scaler: Scaler | None = None

    @property
    def width(self) -> int:
        return self.block.width

    def fit(self, df: DataFrame) -> "Scaled":
        block = self.block.fit(df)
        fit_scaler = (
            scaling.fit_robust_scaler if self.robust else scaling.fit_standard_scaler
        )
        return Scaled(block, self.robust, fit_scaler(df, block.values(), block.width))

    def values(self) -> Column:
        return self.scaler.apply(self.block.values())


@dataclass(frozen=True)
class ScaledSparse:
    """Scales a sparse block by median and interquartile range while preserving sparsity.

    A feature that is 0 in over three quarters of the rows has all its quartiles at 0, so scaling
    is a no-op. Only the remaining features, listed in ``common``, are scaled.
    """

    block: Block
    common: Sequence[int] = ()
    scaler: Scaler | None = None

    @property
    def width(self) -> int:
        return self.block.width

    def fit(self, df: DataFrame) -> "ScaledSparse":
        block = self.block.fit(df)
        with cached(block.add(df, "inputs").select("inputs")) as inputs_df:
            counts_df = (
                inputs_df.select(explode("inputs.columns")).groupBy("col").count()
            )
            common_df = counts_df.filter(4 * col("count") >= inputs_df.count())
            fitted = ScaledSparse(
                block, sorted(column for column, _ in common_df.collect())
            )
            values = fitted._common_values(col("inputs"))
            scaler = scaling.fit_robust_scaler(inputs_df, values, len(fitted.common))
        return replace(fitted, scaler=scaler)

    def add(self, df: DataFrame, output_col: str) -> DataFrame:
        common = np.array(self.common, np.int32)
        width = self.width
        centres = np.array(self.scaler.centres)
        scales = np.array(self.scaler.spreads)

        def scale_batch(batch: pa.Array) -> pa.Array:
            inputs = SparseRows.from_structs(batch)
            positions = np.full(width, -1, np.int32)
            positions[common] = range(len(common))
            is_common = positions.take(inputs.columns) >= 0
            common_inputs = inputs.only(is_common)
            values = np.zeros((len(batch), len(common)))
            values[common_inputs.rows, positions.take(common_inputs.columns)] = (
                common_inputs.values
            )
            merged = inputs.only(~is_common).with_columns(
                common, (values - centres) / scales
            )
            return merged.to_structs()

        scale_udf = arrow_udf(scale_batch, "columns array<int>, values array<double>")
        return self.block.add(df, output_col).withColumn(
            output_col, scale_udf(output_col)
        )

    def _common_values(self, inputs: Column) -> Column:
        def get_value(column: Column) -> Column:
            position = array_position(inputs["columns"], column).cast("int") - 1
            return coalesce(get(inputs["values"], position), lit(0.0))

        return transform(constant_array(self.common, "int"), get_value)


@dataclass(frozen=True)
class Compressed(Dense):
    """Applies a signed log1p transform to a block, replacing null and non-finite values with 0.

    Numbers parsed from free text include twenty-digit serial numbers, and one such outlier makes a
    feature useless to a linear model. The transform preserves order, which is all that trees use.
    """

    block: Dense

    @property
    def width(self) -> int:
        return self.block.width

    def fit(self, df: DataFrame) -> "Compressed":
        return Compressed(self.block.fit(df))

    def values(self) -> Column:
        def signed_log1p(value: Column) -> Column:
            return coalesce(
                signum(value) * log1p(finite_or_null(F.abs(value))), lit(0.0)
            )

        return transform(self.block.values(), signed_log1p)


@dataclass(frozen=True)
class Joined:
    """Concatenates the features of several blocks."""

    blocks: Sequence[Block]

    @property
    def width(self) -> int:
        return sum(block.width for block in self.blocks)

    def fit(self, df: DataFrame) -> "Joined":
        return Joined([block.fit(df) for block in self.blocks])

    def add(self, df: DataFrame, output_col: str) -> DataFrame:
        def shift_indices(block_col: str, offset: int) -> Column:
            return transform(f"{block_col}.columns", lambda column: column + offset)

        block_cols = [f"{output_col}_{i}" for i in range(len(self.blocks))]
        for block, block_col in zip(self.blocks, block_cols, strict=True):
            df = block.add(df, block_col)
        offsets = accumulate((block.width for block in self.blocks), initial=0)
        combined = record(
            columns=concat(*map(shift_indices, block_cols, offsets)),
            values=concat(*(f"{block_col}.values" for block_col in block_cols)),
        )
        return df.withColumn(output_col, combined).drop(*block_cols)
