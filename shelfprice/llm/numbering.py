"""Skew-tolerant row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, shiftright

from shelfprice.operators.joins import make_unique_column_name
from shelfprice.session import task_slots


def with_group_rank(
    df: DataFrame,
    rank_col: str,
    group_col: str,
    order_hash: Column,
    tiebreak_cols: Sequence[str] = (),
) -> DataFrame:
    """Add each row's zero-based rank within its group, ordered by the 64-bit ``order_hash``.

    ``group_col`` must be non-null. Groups are split into buckets by the leading bits of the hash.
    Rows are ranked within each bucket and offset by the row count of the preceding buckets, so no
    task has to hold an entire group. ``df`` is scanned twice.
    """
    bucket_col = make_unique_column_name("part", df)
    offset_col = make_unique_column_name("before", df)
    bucket_bits = (4 * task_slots(df.sparkSession)).bit_length()
    bucketed_df = df.withColumn(bucket_col, shiftright(order_hash, 64 - bucket_bits))
    counts_df = bucketed_df.groupBy(group_col, bucket_col).agg(
        count("*").alias(offset_col)
    )
    running_total = F.sum(offset_col).over(
        Window.partitionBy(group_col).orderBy(bucket_col)
    )
    offsets_df = counts_df.withColumn(offset_col, running_total - col(offset_col))
    local_rank = row_number().over(
        Window.partitionBy(group_col, bucket_col).orderBy(order_hash, *tiebreak_cols)
    )
    ranked_df = bucketed_df.join(offsets_df, [group_col, bucket_col]).withColumn(
        rank_col, col(offset_col) + local_rank - 1
    )
    return ranked_df.drop(bucket_col, offset_col)
