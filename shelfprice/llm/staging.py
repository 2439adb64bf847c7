"""Staging tables for intermediate results that are too large for an uncompressed checkpoint."""

from pyspark.sql import DataFrame

from shelfprice.sources.location import Location

# A single value can be megabytes, so the writer must check its buffer sizes from the first row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_staging_table(df: DataFrame, location: Location) -> DataFrame:
    """Write ``df`` to a new Parquet table, clean up its shuffle files and read the table back."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.options(**_WRITE_OPTIONS).parquet(location.path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(location.path)
