"""Mergeable quantile sketches stored as DataFrames.

A sketch counts values in buckets whose bounds grow geometrically (DDSketch, Masson et al., 2019).
Every quantile estimate has a relative error of at most ``RELATIVE_ACCURACY``, and a sketch has at
most 116 rows per order of magnitude that its values span. Merging sums the bucket counts, which is
exact and order-independent, so sketches can be merged across tasks, sources and languages in any
order with the same result.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log, when

RELATIVE_ACCURACY = 0.01

_GAMMA = (1 + RELATIVE_ACCURACY) / (1 - RELATIVE_ACCURACY)
# Sentinel bucket for zeros: the index is so low that its value underflows to 0.
_ZERO_BUCKET = -(1 << 30)


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of ``bucket`` and ``count`` rows per key. Values must be non-negative."""
    bucket = when(col(value_col) > 0, ceil(log(value_col) / math.log(_GAMMA)))
    non_null_df = df.dropna(subset=value_col)
    return non_null_df.groupBy(
        *keys, bucket.otherwise(_ZERO_BUCKET).alias("bucket")
    ).count()


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same ``keys`` by summing their bucket counts."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's total ``count`` and one quantile column per named probability.

    A quantile is the smallest bucket value whose cumulative fraction is at least the probability.
    """
    key_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(key_window.orderBy("bucket")) / F.sum("count").over(
        key_window
    )
    value = F.pow(_GAMMA, "bucket") * 2 / (1 + _GAMMA)
    quantile_exprs = (
        F.min(when(col("reached") >= q, value)).alias(name)
        for name, q in probabilities.items()
    )
    cdf_df = sketches_df.withColumn("reached", cdf)
    return cdf_df.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_exprs)
