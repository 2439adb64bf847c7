"""Assign row numbers without sorting a whole table or group in a single task.

Rows are split into ordered partitions. A row's position is its rank within its partition plus the
total row count of the preceding partitions.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from shelfprice.session import SEED, materialize, task_slots


def with_shuffled_position(
    df: DataFrame, key: str, stratify_by: str | None = None, seed: int = SEED
) -> DataFrame:
    """Add each row's zero-based ``position`` in a seeded random order, and its ``group_size``.

    Rows are ordered by a hash of the unique ``key``, so the result does not depend on the input
    partitioning. If ``stratify_by`` is given, each stratum is numbered separately; that column
    must have low cardinality and no nulls.
    """
    partition_bits = (4 * task_slots(df.sparkSession)).bit_length()
    key_hash = xxhash64(lit(seed), key)
    partitioned_df = df.withColumns(
        {
            "_draw": key_hash,
            "_slice": shiftright(key_hash, 64 - partition_bits),
            "_group": col(stratify_by) if stratify_by else lit(0),
        }
    )
    return _assign_positions(partitioned_df, ["_draw", key]).drop("_draw")


def with_sorted_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a zero-based ``position``, sorted by the unique key ``order_by``, and ``group_size``."""
    return _assign_positions(
        with_range_partition_id(df, order_by).withColumn("_group", lit(0)), order_by
    )


def with_range_partition_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition about evenly on ``order_by`` and add the partition ID as ``_slice``.

    The boundaries are sampled, so the result is materialized to keep them stable across retries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )


def _assign_positions(partitioned_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    partition_cols = ["_group", "_slice"]
    # Safe to collect: one row per partition and stratum scales with the cluster, not the data.
    partition_counts = (
        partitioned_df.groupBy(*partition_cols).count().toArrow().sort_by("_slice")
    )
    counts_by_group = partition_counts.to_pandas().groupby("_group")["count"]
    offsets = (
        partition_counts.select(partition_cols)
        .append_column(
            "_before",
            pa.array(
                counts_by_group.cumsum() - partition_counts["count"].to_numpy(),
                pa.int64(),
            ),
        )
        .append_column(
            "group_size", pa.array(counts_by_group.transform("sum"), pa.int64())
        )
    )
    rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
    return (
        partitioned_df.join(
            broadcast(partitioned_df.sparkSession.createDataFrame(offsets)),
            partition_cols,
        )
        .withColumn("position", col("_before") + rank - 1)
        .drop("_before", *partition_cols)
    )
