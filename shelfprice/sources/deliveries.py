"""Validation and idempotent ingestion of delivered catalog CSV files.

Input files are a DataFrame of ``file_name`` and ``csv_text``. Spark's CSV reader cannot report why
it rejects a record, nor parse multi-line records from a column, so records and fields are split
with regular expressions. The patterns never backtrack and tolerate malformed quoting.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count_if,
    first,
    get,
    length,
    lit,
    posexplode,
    rank,
    replace,
    size,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from shelfprice.functions import patterns
from shelfprice.session import materialize
from shelfprice.sources.csv_parts import split_at_record_boundaries, with_csv_text
from shelfprice.sources.location import Location
from shelfprice.sources.outputs import is_published, publish, list_published_versions
from shelfprice.sources.tables import (
    PRICED_PRODUCTS_SCHEMA,
    create_empty_table,
    read_folder_files,
)

EXPECTED_HEADER = ",".join(PRICED_PRODUCTS_SCHEMA.names)
RECORD_ERROR_TYPES = ("bad_shape", "bad_id", "bad_price")
FEW_FILES = 1000
PART_BYTES = 32 << 20

_CSV_FILE_GLOB = "*.[cC][sS][vV]"
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n)|")++'
_FIELD_AFTER_COMMA_PATTERN = r',((?:"[^"]*+"|[^",]++|")*+)'
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

# Read schema for each output partition of a load.
_OUTPUT_SCHEMAS = {
    "accepted": "file_name string, sample_id long, catalog_content string, image_link string, "
    "price double",
    "quarantine": "file_name string, record_no int, verdict string, record string",
    "headers": "file_name string",
}


def read_delivery_folder(
    spark: SparkSession,
    folder: str,
    part_bytes: int = PART_BYTES,
    table: Location | None = None,
) -> DataFrame:
    """Read a folder's ``.csv`` files (case-insensitive extension), one row per file.

    A file larger than ``part_bytes`` is split at record boundaries into several rows, each with its
    record offset in ``records_before``. Such a file is not opened if already loaded into ``table``.
    """
    files = read_folder_files(spark, folder, _CSV_FILE_GLOB, part_bytes)
    small_files = files.select(
        "file_name", col("content").cast("string").alias("csv_text")
    )
    listing = spark.read.load(str(folder), "binaryFile", pathGlobFilter=_CSV_FILE_GLOB)
    large_files = listing.filter(col("length") > part_bytes).select(
        _file_name(), "path", "length"
    )
    if table is not None and not large_files.isEmpty():
        large_files = filter_new_files(large_files, table)
    if large_files.isEmpty():
        return small_files
    return small_files.withColumn("records_before", lit(0)).union(
        _split_large_files(large_files, part_bytes)
    )


def validate_records(files: DataFrame) -> DataFrame:
    """Parse files into one row per ``record``, with typed fields and a validation ``verdict``.

    A file's first record is its ``header``. If that is invalid or missing, the whole file yields a
    single ``bad_header`` row. Every other record is ``accepted`` or is labeled with the first of
    the ``RECORD_ERROR_TYPES`` that applies.
    """
    if "records_before" not in files.columns:
        files = files.withColumn("records_before", lit(0))
    records = col("records")
    offset = col("records_before")
    first_record = get(records, 0)
    records_to_parse = when(
        (offset > 0) | (first_record == EXPECTED_HEADER), records
    ).otherwise(array(first_record))
    record, fields = col("record"), col("fields")
    parsed_df = (
        files.withColumn("records", patterns.find_all(col("csv_text"), _RECORD_PATTERN))
        .select(
            "file_name", offset, posexplode(records_to_parse).alias("place", "record")
        )
        .select(
            "file_name",
            (offset + col("place")).cast("int").alias("record_no"),
            "record",
        )
        .withColumn("fields", _split_fields(record))
        .withColumns(
            {
                name: _unquote(get(fields, i))
                for i, name in enumerate(PRICED_PRODUCTS_SCHEMA.names)
            }
        )
    )
    raw_id = col("sample_id")
    raw_price = col("price")
    sample_id = when(raw_id.rlike(_INTEGER_PATTERN), raw_id.try_cast("long"))
    price = when(raw_price.rlike(_DECIMAL_PATTERN), raw_price.cast("double"))
    verdict = (
        when((col("record_no") == 0) & (record == EXPECTED_HEADER), "header")
        .when(col("record_no") == 0, "bad_header")
        .when(size(fields) != len(PRICED_PRODUCTS_SCHEMA), "bad_shape")
        .when(sample_id.isNull(), "bad_id")
        .when(raw_price.isNotNull() & price.isNull(), "bad_price")
        .otherwise("accepted")
    )
    output_columns = {"verdict": verdict, "sample_id": sample_id, "price": price}
    return parsed_df.withColumns(output_columns).drop("fields")


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's header validity and record counts by verdict."""
    verdict = col("verdict")
    return (
        validate_records(files)
        .groupBy("file_name")
        .agg(
            bool_or(verdict == "header").alias("header_ok"),
            count_if(col("record_no") > 0).alias("n_records"),
            *(
                count_if(verdict == error_type).alias(f"n_{error_type}")
                for error_type in RECORD_ERROR_TYPES
            ),
            count_if(verdict == "accepted").alias("n_accepted"),
            count_if((verdict == "accepted") & col("price").isNull()).alias(
                "n_unpriced"
            ),
        )
    )


def load_new_files(files: DataFrame, table: Location) -> None:
    """Append files not yet loaded into ``table``, matched by name, as a new load.

    Accepted records, quarantined records and the file list are published atomically in one write.
    An interrupted load is never read, and its files still count as new.
    """
    verdict, part = col("verdict"), col("part")
    destination = (
        when(verdict == "accepted", "accepted")
        .when(verdict == "header", "headers")
        .otherwise("quarantine")
    )
    records = (
        validate_records(filter_new_files(files, table))
        .withColumn("part", destination)
        .withColumn("record", when(part == "quarantine", col("record")))
    )
    with publish(table) as version:
        records.write.partitionBy("part").parquet((version / "records").path)


def filter_new_files(files: DataFrame, table: Location) -> DataFrame:
    """Return the files whose names do not appear in any published load of ``table``."""
    if not is_published(table):
        return files
    rejected_files = read_quarantine(table).filter(col("verdict") == "bad_header")
    processed_files = _read_load_output(table, "headers").union(
        rejected_files.select("file_name")
    )
    new_files = files.join(processed_files, "file_name", "anti")
    # Usually few files are new, and filtering by name lets the scan skip the contents of the rest.
    new_names = [name for (name,) in new_files.select("file_name").take(FEW_FILES + 1)]
    return (
        files.filter(col("file_name").isin(new_names))
        if len(new_names) <= FEW_FILES
        else new_files
    )


def read_accepted(table: Location) -> DataFrame:
    """Read the accepted records from all loads."""
    return _read_load_output(table, "accepted")


def read_quarantine(table: Location) -> DataFrame:
    """Read the rejected files and records from all loads, with the reason in ``verdict``."""
    return _read_load_output(table, "quarantine")


def _file_name() -> Column:
    return substring_index("path", "/", -1).alias("file_name")


def _split_large_files(files: DataFrame, part_bytes: int) -> DataFrame:
    """Split large files into parts. If a header is invalid, keep only the part containing it."""
    parts_df = with_csv_text(split_at_record_boundaries(files, part_bytes))
    part_stats_df = parts_df.withColumn(
        "records", patterns.find_all(col("csv_text"), _RECORD_PATTERN)
    ).select(
        "path",
        "start",
        "end",
        size("records").alias("n_records"),
        (get("records", 0) == EXPECTED_HEADER).alias("is_headed"),
    )
    file_window = Window.partitionBy("path")
    n_records = col("n_records")
    empty_last_window = file_window.orderBy(n_records == 0, "start")
    offsets_df = materialize(part_stats_df).withColumns(
        {
            "records_before": F.sum(n_records).over(empty_last_window) - n_records,
            "wanted": first("is_headed").over(empty_last_window)
            | (rank().over(empty_last_window) == 1),
        }
    )
    return with_csv_text(offsets_df.filter("wanted")).select(
        _file_name(), "csv_text", "records_before"
    )


def _read_load_output(table: Location, part: str) -> DataFrame:
    schema = StructType.fromDDL(_OUTPUT_SCHEMAS[part])
    folders = (
        version / "records" / f"part={part}"
        for version in list_published_versions(table)
    )
    paths = [folder.path for folder in folders if folder.exists()]
    if not paths:
        return create_empty_table(table.spark, schema)
    return table.spark.read.schema(schema).parquet(*paths)


def _split_fields(record: Column) -> Column:
    return patterns.find_all(concat(lit(","), record), _FIELD_AFTER_COMMA_PATTERN, 1)


def _unquote(field: Column) -> Column:
    """Strip CSV quoting from a field, returning null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
