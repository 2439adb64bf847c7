"""Helpers for reading tables as streams and running streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shelfprice.sources.location import Location
from shelfprice.sources.outputs import get_current_version, is_published, publish
from shelfprice.sources.tables import SCHEMAS, create_empty_table

# Approximate micro-batch size for a backlog, which also bounds the data per batch for a hot key.
BATCH_BYTES = 8 << 30


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` as a file stream with the table's declared schema."""
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    path_glob = _table_path(spark, data_dir, name).removesuffix("parquet") + "{parquet}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    return reader.parquet(path_glob)


def read_backlog(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stream's currently available data as a batch DataFrame, which may be empty."""
    return spark.read.schema(SCHEMAS[name]).parquet(_table_path(spark, data_dir, name))


def run_stream(
    writer: DataStreamWriter, folder: Location, interval: str | None
) -> None:
    """Process the available data and return, or trigger every ``interval``, such as "1 minute".

    Offsets and state are stored in ``<folder>/checkpoint``, from which the next run resumes.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", (folder / "checkpoint").path).trigger(
        **trigger
    )
    writer.start().awaitTermination()


def publish_streaming_aggregate(
    aggregates: DataFrame, folder: Location, interval: str | None
) -> DataFrame:
    """Publish a small streaming aggregate in full after each batch and return the latest result.

    Spark applies each batch to its state exactly once, so a replay republishes the same result.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with publish(folder) as version:
            batch_df.write.parquet((version / "figures").path)

    run_stream(
        aggregates.writeStream.outputMode("complete").foreachBatch(publish_batch),
        folder,
        interval,
    )
    return read_current_aggregates(folder, aggregates.schema)


def read_current_aggregates(folder: Location, schema: StructType) -> DataFrame:
    if not is_published(folder):
        return create_empty_table(folder.spark, schema)
    return folder.spark.read.schema(schema).parquet(
        (get_current_version(folder) / "figures").path
    )


def _table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    table = Location(spark, str(data_dir)) / f"{name}.parquet"
    if not table.exists():
        raise FileNotFoundError(f"table {name} is missing from {data_dir}")
    return table.path
