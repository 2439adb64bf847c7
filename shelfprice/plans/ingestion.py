"""Catalog ingestion: CSV deliveries, change feed upserts and data checks before training."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnan, isnull, length, lit

from shelfprice.functions import patterns
from shelfprice.functions.columns import finite_or_null, record
from shelfprice.operators import changes
from shelfprice.operators.embeddings import usable_embeddings
from shelfprice.operators.summaries import aggregate_to_rows
from shelfprice.sources import deliveries
from shelfprice.sources.location import Location, resolve_job_folder
from shelfprice.sources.outputs import publish, get_snapshot_and_change_paths
from shelfprice.sources.tables import (
    read_catalogs,
    read_optional_table,
    read_table,
    union_catalogs,
)

log = logging.getLogger(__name__)


def ingest_catalog_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    part_bytes: int = deliveries.PART_BYTES,
) -> DataFrame:
    """Load delivered catalog CSV files into a typed table and return all of its records.

    Files are read from ``csv_dir`` if given, otherwise from the ``catalog_csv`` table. Files with
    an invalid header and malformed records are quarantined with a reason. Each file name is loaded
    at most once. Large files in ``csv_dir`` are split into one task per ``part_bytes``.
    """
    table = resolve_job_folder(spark, output_dir)
    deliveries.load_new_files(
        _read_delivered_files(spark, data_dir, csv_dir, part_bytes, table), table
    )
    return deliveries.read_accepted(table)


def audit_catalog_csv(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    part_bytes: int = deliveries.PART_BYTES,
) -> DataFrame:
    """Report each delivered file's header validation result and failed record count per check."""
    return deliveries.audit_files(
        _read_delivered_files(spark, data_dir, csv_dir, part_bytes)
    )


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both catalogs, fill null text with empty strings and drop training rows with no price.

    The test catalog is optional. Zero, negative and outlier prices are kept.
    """
    train_df = read_table(spark, data_dir, "catalog_train")
    test_df = read_optional_table(spark, data_dir, "catalog_test")
    is_price_missing = isnull("price") | isnan("price")
    log.info(
        "dropping %d training rows without a price",
        train_df.filter(is_price_missing).count(),
    )
    return union_catalogs(train_df.filter(~is_price_missing), test_df).fillna(
        "", ["catalog_content"]
    )


def upsert_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compact_after: int = 16,
) -> DataFrame:
    """Upsert the change feed into the catalog, applying the latest change for each product.

    The first run applies the feed to ``catalog_train`` and writes a ``snapshot``. Later runs write
    only the deduplicated ``changes``, so their cost scales with the feed rather than the catalog.
    Once ``compact_after`` change batches exist, the next run compacts them into a new snapshot.
    The previous version stays readable until a run completes. Changes with no id or timestamp are
    quarantined.
    """
    folder = resolve_job_folder(spark, output_dir)
    change_feed = read_table(spark, data_dir, "catalog_updates")
    price = finite_or_null(col("price"))
    latest_changes = changes.get_latest_valid_changes(
        change_feed.withColumn("price", price)
    )
    snapshot_path, change_paths = get_snapshot_and_change_paths(folder)
    with publish(folder) as version_dir:
        if snapshot_path is not None and len(change_paths) < compact_after:
            latest_changes.write.parquet((version_dir / "changes").path)
        else:
            if snapshot_path is None:
                catalog = changes.init_catalog_snapshot(
                    read_table(spark, data_dir, "catalog_train")
                )
            else:
                catalog = _read_stored_catalog(folder)
            merged = changes.apply_changes(
                catalog.withColumn("price", price), latest_changes
            )
            merged.write.parquet((version_dir / "snapshot").path)
        change_feed.filter(~changes.is_valid_change()).write.parquet(
            (version_dir / "quarantine").path
        )
    return read_merged_catalog(spark, folder.path)


def read_merged_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Read the catalog maintained by ``upsert_catalog``, with all changes applied."""
    return _read_stored_catalog(resolve_job_folder(spark, catalog_dir)).drop(
        "changed_at"
    )


def side_input_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per catalog with text, an image file, a valid embedding, and all three."""
    image_files = read_table(spark, data_dir, "image_files").filter(
        length("file_bytes") > 0
    )
    embeddings = usable_embeddings(read_table(spark, data_dir, "text_embeddings"))
    has_text = patterns.matches(col("catalog_content"), r"\S")
    products = (
        read_catalogs(spark, data_dir)
        .select("dataset", "sample_id", has_text.alias("text"))
        .join(
            image_files.select("sample_id", lit(True).alias("file")),
            "sample_id",
            "left",
        )
        .join(
            embeddings.select("sample_id", lit(True).alias("vector")),
            "sample_id",
            "left",
        )
    )

    def aggregate_coverage(dataset: str) -> Column:
        in_dataset = col("dataset") == dataset
        text_flag, file_flag, vector_flag = (
            in_dataset & col(name) for name in ("text", "file", "vector")
        )
        return record(
            dataset=lit(dataset),
            n_products=count_if(in_dataset),
            n_with_text=count_if(text_flag),
            n_with_file=count_if(file_flag),
            n_with_vector=count_if(vector_flag),
            n_complete=count_if(text_flag & file_flag & vector_flag),
        )

    return aggregate_to_rows(
        products, [aggregate_coverage("train"), aggregate_coverage("test")]
    )


def _read_stored_catalog(folder: Location) -> DataFrame:
    snapshot_path, change_paths = get_snapshot_and_change_paths(folder)
    if snapshot_path is None:
        raise FileNotFoundError(f"{folder} holds no catalog")
    catalog = folder.spark.read.parquet(snapshot_path)
    if not change_paths:
        return catalog
    latest_changes = changes.get_latest_valid_changes(
        folder.spark.read.parquet(*change_paths)
    )
    return changes.apply_changes(catalog, latest_changes)


def _read_delivered_files(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None,
    part_bytes: int,
    table: Location | None = None,
) -> DataFrame:
    if csv_dir is not None:
        return deliveries.read_delivery_folder(spark, csv_dir, part_bytes, table)
    return read_table(spark, data_dir, "catalog_csv", spread=True).select(
        "file_name", "csv_text"
    )
