"""Tiling of within-group pairwise comparisons into tasks of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from shelfprice.operators.joins import skew_aware_join
from shelfprice.session import materialize

TILE_COLUMNS = ("group", "first", "second")


def assign_tiles(members_df: DataFrame, load: Column) -> DataFrame:
    """Assign members (``group``, ``id``, ``active``) to tiles keyed by ``TILE_COLUMNS``.

    A tile is a pair of blocks, ``first`` and ``second``, and ``side`` is a member's own block.
    Every active member is paired with every other member of its group in exactly one tile, with
    one of the two in each block. Pairs of inactive members need not be compared, so a very large
    group with few active members needs few tiles.

    ``load`` is the fraction of a block's capacity that a member uses. A group with a total load of
    at most 2 becomes a single tile with one block. A larger group is hash-partitioned into blocks,
    and its members are replicated once for each block they must be compared with.
    """
    is_active = col("active")
    loads_df = members_df.groupBy("group").agg(
        F.sum(when(is_active, load).otherwise(0)).alias("active_load"),
        F.sum(when(~is_active, load).otherwise(0)).alias("passive_load"),
    )
    large_groups_df = loads_df.filter(
        col("active_load") + col("passive_load") > 2
    ).select(
        "group",
        ceil("active_load").cast("int").alias("active_sides"),
        ceil("passive_load").cast("int").alias("passive_sides"),
    )
    n_active = col("active_sides")
    n_passive = col("passive_sides")
    id_hash = F.hash("id")
    is_small_group = n_active.isNull()
    block_index = when(is_small_group, 0).when(is_active, pmod(id_hash, n_active))
    n_replicas = (
        when(is_small_group, 1)
        .when(is_active, n_active + n_passive)
        .otherwise(n_active)
    )
    return (
        skew_aware_join(members_df, materialize(large_groups_df), "group")
        .withColumn("side", block_index.otherwise(n_active + pmod(id_hash, n_passive)))
        .withColumn(
            "other", explode(when(n_replicas > 0, sequence(lit(0), n_replicas - 1)))
        )
        .withColumns(
            {"first": least("side", "other"), "second": greatest("side", "other")}
        )
        .drop("active_sides", "passive_sides", "other")
    )
