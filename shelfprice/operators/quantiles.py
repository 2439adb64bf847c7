"""Exact distributed quantiles that never collect a column or a large group on a single node.

Spark's ``percentile`` merges all distinct values of a group in one task, and ``percentile_approx``
is not exact. Quantile q lies at position q * (n - 1) of the sorted values and is interpolated
linearly. Non-finite values are ignored.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    median,
    posexplode,
    signum,
    when,
)

from shelfprice.functions.columns import finite_or_null, is_finite
from shelfprice.operators.ranking import with_range_partition_id

# Approximate limit on the histogram bins collected per pass, across all columns.
CELL_BUDGET = 1 << 18

# Groups with up to this many rows may be sorted in a single task.
SMALL_GROUP_ROWS = 50_000

# The initial histogram is log-scaled: bins are fine where |log2(|value|)| <= _OCTAVES, else coarse.
_OCTAVES = 32


class Quantiles(NamedTuple):
    """A column's count of finite values and its quantiles, which are None if the count is 0."""

    count: int
    values: list[float | None]


class _SearchRange(NamedTuple):
    """Bounds on a target value, which has the given ``rank`` among values in ``[low, high]``."""

    low: float
    high: float
    rank: int


class _Histogram(NamedTuple):
    """Sorted, disjoint bins with their minimum values, maximum values and cumulative counts."""

    lows: np.ndarray
    highs: np.ndarray
    ends: np.ndarray

    def narrow(self, rank: int) -> _SearchRange:
        bin_index = int(np.searchsorted(self.ends, rank, side="right"))
        low = float(self.lows[bin_index])
        high = float(self.highs[bin_index])
        start = int(self.ends[bin_index - 1]) if bin_index else 0
        if rank == start:
            return _SearchRange(low, low, 0)
        if rank == self.ends[bin_index] - 1:
            return _SearchRange(high, high, 0)
        return _SearchRange(low, high, rank - start)


def quantiles(
    df: DataFrame, column: Column, probabilities: Sequence[float]
) -> Quantiles:
    """Compute exact quantiles of a single column."""
    return compute_vector_quantiles(df, array(column), 1, probabilities)[0]


def compute_vector_quantiles(
    df: DataFrame, vector: Column, width: int, probabilities: Sequence[float]
) -> list[Quantiles]:
    """Compute exact quantiles for each of the ``width`` positions of an array column.

    A histogram locates the bin containing each target rank, and the next pass splits only those
    bins. Each pass is a scan with a small aggregation, and almost any input converges in two or
    three. Duplicate values help, since a bin with a single distinct value needs no splitting.
    """
    values_df = df.select(
        posexplode(vector.cast("array<double>")).alias("series", "value")
    )
    values_df = values_df.filter(is_finite(col("value")))
    histograms = _build_initial_histograms(values_df, width)
    counts = {
        series: int(histogram.ends[-1]) for series, histogram in histograms.items()
    }
    # Use rational arithmetic so that a position such as 0.3 * 10 is exactly 3.
    exact_probs = [Fraction(prob).limit_denominator(10**9) for prob in probabilities]
    positions = {
        series: [q * (count - 1) for q in exact_probs]
        for series, count in counts.items()
    }
    search_ranges = {
        (series, rank): histograms[series].narrow(rank)
        for series in histograms
        for position in positions[series]
        for rank in (math.floor(position), math.ceil(position))
    }
    while unresolved := {
        key: bounds for key, bounds in search_ranges.items() if bounds.low < bounds.high
    }:
        search_ranges |= _narrow_ranges(values_df, unresolved)

    def interpolate(series: int, position: Fraction) -> float:
        lower, upper = (
            search_ranges[series, round_fn(position)].low
            for round_fn in (math.floor, math.ceil)
        )
        return lower + (upper - lower) * float(position % 1)

    return [
        (
            Quantiles(
                counts[series],
                [interpolate(series, position) for position in positions[series]],
            )
            if series in counts
            else Quantiles(0, [None] * len(probabilities))
        )
        for series in range(width)
    ]


def compute_group_medians(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute the exact median of each column per ``key``, for any number and size of groups.

    The median is null for a group with no finite values. Spark's built-in median is used only if
    a row count shows that every group is small.
    """
    (max_group_size,) = df.groupBy(key).count().agg(F.max("count")).first()
    if (max_group_size or 0) <= SMALL_GROUP_ROWS:
        medians = [median(finite_or_null(col(name))).alias(name) for name in columns]
        return df.groupBy(key).agg(*medians)
    return (
        df.select(key)
        .distinct()
        .join(_compute_partitioned_medians(df, key, columns), key, "left")
    )


def _compute_partitioned_medians(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Range-partition the value counts and locate each median using cumulative sums."""
    group_cols = [key, "series"]
    values_df = df.select(key, posexplode(array(*columns)).alias("series", "value"))
    value_counts = (
        values_df.filter(is_finite(col("value"))).groupBy(*group_cols, "value").count()
    )
    partitioned_df = with_range_partition_id(value_counts, [*group_cols, "value"])

    # The median position is doubled to keep it an integer, and is relative to the partition start.
    size = col("size")
    group_window = Window.partitionBy(*group_cols)
    offset = F.sum(size).over(group_window.orderBy("_slice")) - size
    median_partitions = (
        partitioned_df.groupBy(*group_cols, "_slice")
        .agg(F.sum("count").alias("size"))
        .withColumn("twice_middle", F.sum(size).over(group_window) - 1 - 2 * offset)
        .filter(col("twice_middle").between(-1, 2 * size - 1))
    )
    cumulative_count = col("end")
    middle_values = (
        partitioned_df.join(median_partitions, [*group_cols, "_slice"])
        .withColumn(
            "end",
            F.sum("count").over(
                Window.partitionBy(*group_cols, "_slice").orderBy("value")
            ),
        )
        .filter(
            col("twice_middle").between(
                2 * (cumulative_count - col("count")) - 1, 2 * cumulative_count - 1
            )
        )
    )
    medians = [
        avg(when(col("series") == series, col("value"))).alias(name)
        for series, name in enumerate(columns)
    ]
    return middle_values.groupBy(key).agg(*medians)


def _build_initial_histograms(
    values_df: DataFrame, width: int
) -> dict[int, _Histogram]:
    value = col("value")
    bins_per_octave = max(4, CELL_BUDGET // (4 * _OCTAVES * max(width, 1)))
    log_magnitude = log2(F.abs(value))
    fine_bin = floor(
        least(greatest(log_magnitude, lit(-_OCTAVES)), lit(_OCTAVES)) * bins_per_octave
    )
    # Bin IDs must be distinct but need not be ordered, so encode the sign in the fractional part.
    bin_id = fine_bin + floor(log_magnitude / 8) + signum(value) / 4
    return _build_histograms(values_df, "series", bin_id)


def _narrow_ranges(
    values_df: DataFrame, search_ranges: dict[tuple[int, int], _SearchRange]
) -> dict[tuple[int, int], _SearchRange]:
    """Split each unresolved range into equal-width bins and narrow it to the target rank's bin."""
    ranges = sorted(
        {
            (series, bounds.low, bounds.high)
            for (series, _), bounds in search_ranges.items()
        }
    )
    ranges_table = pa.table(
        [range(len(ranges)), *zip(*ranges, strict=True)],
        ["range", "series", "low", "high"],
    )
    value = col("value")
    low = col("low")
    high = col("high")
    in_range_df = values_df.join(
        broadcast(values_df.sparkSession.createDataFrame(ranges_table)), "series"
    ).filter(value.between(low, high))
    bin_id = floor((value - low) / (high - low) * max(16, CELL_BUDGET // len(ranges)))
    histograms = {
        ranges[index]: histogram
        for index, histogram in _build_histograms(in_range_df, "range", bin_id).items()
    }
    return {
        (series, rank): histograms[series, bounds.low, bounds.high].narrow(bounds.rank)
        for (series, rank), bounds in search_ranges.items()
    }


def _build_histograms(
    values_df: DataFrame, group_col: str, bin_id: Column
) -> dict[int, _Histogram]:
    bins = (
        values_df.groupBy(group_col, bin_id.alias("cell"))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("n"),
        )
        .drop("cell")
        .toArrow()
        .sort_by([(group_col, "ascending"), ("low", "ascending")])
    )
    group_ids, lows, highs, counts = (column.to_numpy() for column in bins.columns)
    group_spans = zip(
        *np.unique(group_ids, return_index=True, return_counts=True), strict=True
    )
    group_slices = {
        int(group_id): slice(start, start + length)
        for group_id, start, length in group_spans
    }
    return {
        group_id: _Histogram(
            lows[group_slice], highs[group_slice], counts[group_slice].cumsum()
        )
        for group_id, group_slice in group_slices.items()
    }
