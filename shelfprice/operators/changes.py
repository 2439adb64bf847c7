"""Upserts from a change feed into the catalog, using last-write-wins per product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from shelfprice.operators.joins import broadcast_if_small
from shelfprice.session import materialize

RECORD_COLUMNS = ("catalog_content", "image_link", "price")
RECENCY_COLUMNS = ("changed_at", "update_id")


def is_valid_change() -> Column:
    """Check that a change has a non-null product ID and timestamp."""
    return col("sample_id").isNotNull() & col("changed_at").isNotNull()


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return each product's latest row by ``changed_at``, breaking ties by highest ``update_id``.

    Uses an aggregate rather than a window so that map-side partial aggregation reduces a hot key
    to one row per task before the shuffle.
    """
    payload = struct(*(name for name in changes_df.columns if name != "sample_id"))
    latest_df = changes_df.groupBy("sample_id").agg(
        max_by(payload, struct(*RECENCY_COLUMNS)).alias("latest")
    )
    return latest_df.select("sample_id", "latest.*")


def get_latest_valid_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest valid change per product, keeping only the columns the catalog stores."""
    valid_df = changes_df.filter(is_valid_change())
    return get_latest_changes(
        valid_df.select("sample_id", *RECORD_COLUMNS, *RECENCY_COLUMNS)
    )


def init_catalog_snapshot(products_df: DataFrame) -> DataFrame:
    """Create the initial catalog snapshot with the schema that ``apply_changes`` expects."""
    return products_df.select(
        "sample_id",
        *RECORD_COLUMNS,
        lit(None).cast("long").alias("update_id"),
        lit(None).cast("timestamp_ntz").alias("changed_at"),
        lit("kept").alias("status"),
    )


def apply_changes(catalog_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Upsert the output of ``get_latest_valid_changes`` into ``catalog_df``.

    Each row stores the version of its last change, and ``status`` (kept, updated or inserted) is
    relative to the original catalog. The merge is therefore idempotent, and the feed can be applied
    in any order and in any number of batches. A small feed is broadcast to avoid shuffling the
    catalog's text.
    """
    update_cols = [*RECORD_COLUMNS, *RECENCY_COLUMNS]
    changes_df = materialize(changes_df)
    incoming_df = changes_df.select("sample_id", struct(*update_cols).alias("offer"))

    incoming, status = col("offer"), col("status")
    is_newer = struct(
        *(incoming[name].alias(name) for name in RECENCY_COLUMNS)
    ) > struct(*RECENCY_COLUMNS)
    merge_exprs = {
        name: when(is_newer, incoming[name]).otherwise(col(name))
        for name in update_cols
    }
    merge_exprs["status"] = when(is_newer & (status == "kept"), "updated").otherwise(
        status
    )
    existing_df = catalog_df.join(
        broadcast_if_small(incoming_df), "sample_id", "left"
    ).withColumns(merge_exprs)
    inserts_df = changes_df.join(catalog_df, "sample_id", "anti").withColumn(
        "status", lit("inserted")
    )
    return existing_df.select(*catalog_df.columns).union(
        inserts_df.select(*catalog_df.columns)
    )
