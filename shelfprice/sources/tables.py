"""Input table schemas and the readers that enforce them."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substring_index, url_decode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shelfprice.functions.columns import quoted_col
from shelfprice.session import estimate_size_bytes
from shelfprice.sources.location import Location

log = logging.getLogger(__name__)

# Below this many bytes per core, a scan has too few row groups to use all cores.
SMALL_TABLE_BYTES_PER_CORE = 16 << 20


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_PRODUCT_FIELDS = {
    "sample_id": LongType(),
    "catalog_content": StringType(),
    "image_link": StringType(),
}
SCORE_COLUMNS = ("ridge", "elastic", "forest", "leaf_boost", "depth_boost")
_SCORES_SCHEMA = _build_schema(
    sample_id=LongType(),
    fold=IntegerType(),
    **dict.fromkeys(SCORE_COLUMNS, DoubleType()),
)

PRODUCTS_SCHEMA = _build_schema(**_PRODUCT_FIELDS)
PRICED_PRODUCTS_SCHEMA = _build_schema(**_PRODUCT_FIELDS, price=DoubleType())
PRICES_SCHEMA = _build_schema(sample_id=LongType(), price=DoubleType())

# Composite product key for the union of both catalogs, since an id may occur in both.
CATALOG_KEY = ("dataset", "sample_id")

# Required columns for each table. Extra columns are passed through unchanged.
SCHEMAS = {
    "catalog_train": PRICED_PRODUCTS_SCHEMA,
    "catalog_test": PRODUCTS_SCHEMA,
    "catalog_csv": _build_schema(file_name=StringType(), csv_text=StringType()),
    "catalog_updates": _build_schema(
        update_id=LongType(),
        **_PRODUCT_FIELDS,
        price=DoubleType(),
        changed_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
    ),
    "true_prices": PRICES_SCHEMA,
    "run_predictions": _build_schema(
        run_name=StringType(), sample_id=LongType(), price=DoubleType()
    ),
    "oof_scores": _SCORES_SCHEMA,
    "test_scores": _SCORES_SCHEMA,
    "image_files": _build_schema(
        sample_id=LongType(), file_name=StringType(), file_bytes=BinaryType()
    ),
    "image_hosts": _build_schema(
        image_link=StringType(),
        busy_requests=IntegerType(),
        status_code=IntegerType(),
        body=BinaryType(),
    ),
    "sentence_models": _build_schema(
        model_name=StringType(), network=BinaryType(), tokenizer=BinaryType()
    ),
    "text_embeddings": _build_schema(
        sample_id=LongType(), embedding=ArrayType(FloatType())
    ),
    "listings": _build_schema(listing_id=LongType(), price=DoubleType()),
    "word_lists": _build_schema(
        list_kind=StringType(),
        list_name=StringType(),
        list_rank=IntegerType(),
        term=StringType(),
    ),
}


def find_table(spark: SparkSession, data_dir: str, name: str) -> Location | None:
    """Locate ``<name>.parquet``, falling back to ``<name>.csv``; either may be a file or folder."""
    candidates = (
        Location(spark, str(data_dir)) / f"{name}.{extension}"
        for extension in ("parquet", "csv")
    )
    return next((location for location in candidates if location.exists()), None)


def require_table(spark: SparkSession, data_dir: str, name: str) -> Location:
    location = find_table(spark, data_dir, name)
    if location is None:
        raise FileNotFoundError(f"table {name} is missing from {data_dir}")
    return location


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a named input table and enforce its schema.

    Set ``spread`` before expensive per-row work: a table whose scan cannot use all cores is then
    repartitioned by its first column. A large Parquet table is never shuffled for this.
    """
    return read_table_with_schema(spark, data_dir, name, SCHEMAS[name], spread)


def read_table_with_schema(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    spread: bool = False,
) -> DataFrame:
    """Like ``read_table``, but for any table name, with an explicit ``schema``."""
    return read_file(spark, require_table(spark, data_dir, name).path, schema, spread)


def read_training_texts(
    spark: SparkSession, data_dir: str, text_column: str
) -> DataFrame:
    """Read the training catalog with ``text_column`` aliased to ``catalog_content``."""
    schema = _build_schema(
        sample_id=LongType(), **{text_column: StringType()}, price=DoubleType()
    )
    catalog = read_table_with_schema(
        spark, data_dir, "catalog_train", schema, spread=True
    )
    return catalog.select(
        "sample_id", quoted_col(text_column).alias("catalog_content"), "price"
    )


def read_file_with_id(
    spark: SparkSession, path: str, id_column: str, schema: StructType
) -> DataFrame:
    """Read a file, enforce ``schema`` and copy ``id_column`` to ``sample_id``."""
    df = read_file(spark, path, schema)
    if id_column not in df.columns:
        raise ValueError(f"{path} lacks the column {id_column}")
    return df.withColumn("sample_id", quoted_col(id_column))


def read_table_with_id(
    spark: SparkSession, data_dir: str, name: str, id_column: str
) -> DataFrame:
    """Read a table whose products are keyed by ``id_column``, which may have any type."""
    path = require_table(spark, data_dir, name).path
    return read_file_with_id(
        spark, path, id_column, StructType(SCHEMAS[name].fields[1:])
    )


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Like ``read_table``, but return an empty DataFrame if the table is missing."""
    if find_table(spark, data_dir, name) is None:
        log.warning("table %s is missing from %s; going on without it", name, data_dir)
        return create_empty_table(spark, SCHEMAS[name])
    return read_table(spark, data_dir, name, spread)


def read_catalogs(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read and union the train and test catalogs."""
    return union_catalogs(
        read_table(spark, data_dir, "catalog_train", spread),
        read_table(spark, data_dir, "catalog_test", spread),
    )


def union_catalogs(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test catalogs, labeling each row in a ``dataset`` column.

    Only common columns are kept, so no feature can exist in just one dataset. The exception is
    ``price``, which is null for test products.
    """
    common_columns = [
        name for name in train.columns if name in test.columns and name != "price"
    ]
    return train.select(
        lit("train").alias("dataset"), *common_columns, "price"
    ).unionByName(
        test.select(lit("test").alias("dataset"), *common_columns),
        allowMissingColumns=True,
    )


def filter_train_rows(catalogs: DataFrame) -> DataFrame:
    return catalogs.where(col("dataset") == "train")


def filter_test_rows(catalogs: DataFrame) -> DataFrame:
    return catalogs.where(col("dataset") == "test")


def read_file(
    spark: SparkSession, path: str, schema: StructType, spread: bool = False
) -> DataFrame:
    """Read Parquet if ``path`` ends in ``.parquet``, else CSV, and enforce ``schema``."""
    path = str(path)
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"{path} does not exist")
    df = (
        spark.read.parquet(path)
        if _is_parquet(path)
        else _read_csv(spark, path, schema)
    )
    df = enforce_schema(df, schema, path)
    num_cores = spark.sparkContext.defaultParallelism
    if spread and _is_underpartitioned(df, path, num_cores):
        return df.repartition(num_cores, schema.names[0])
    return df


def read_folder_files(
    spark: SparkSession, folder: str, pattern: str = "*", max_bytes: int | None = None
) -> DataFrame:
    """Read the ``file_name`` and ``content`` of files matching ``pattern``, including empty ones.

    Files larger than ``max_bytes`` are skipped so that the caller can read them in parts.
    """

    def decode_file_name(uri_column: str) -> Column:
        # Spark percent-encodes the name but leaves plus signs literal, so escape them first.
        encoded_name = substring_index(uri_column, "/", -1)
        return url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias(
            "file_name"
        )

    files = spark.read.load(str(folder), "binaryFile", pathGlobFilter=pattern)
    non_empty_files = files.select(
        decode_file_name("_metadata.file_name"), "content", "length"
    )
    # Spark lists empty files but returns no rows for them.
    listing = create_small_table(
        spark, [(uri,) for uri in files.inputFiles()], "address string"
    )
    empty_files = listing.select(decode_file_name("address")).join(
        non_empty_files, "file_name", "anti"
    )
    if max_bytes is not None:
        non_empty_files = non_empty_files.where(col("length") <= max_bytes)
    return non_empty_files.drop("length").union(
        empty_files.withColumn("content", lit(b""))
    )


def enforce_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Cast ``df`` to the types in ``schema``, raising on missing or incompatible columns."""
    actual_types = {field.name: field.dataType for field in df.schema}
    casts = {}
    for field in schema:
        if field.name not in actual_types:
            raise ValueError(f"{source} lacks the column {field.name}")
        if not _is_compatible_type(actual_types[field.name], field.dataType):
            raise ValueError(
                f"column {field.name} of {source} is {actual_types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
        if actual_types[field.name] != field.dataType:
            casts[field.name] = col(field.name).cast(field.dataType)
    return df.withColumns(casts) if casts else df


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can recognize as empty and prune."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow from a few local rows, such as model coefficients."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _is_underpartitioned(df: DataFrame, path: str, num_cores: int) -> bool:
    if not _is_parquet(path):
        # Multiline CSV files are not splittable, regardless of size.
        return df.rdd.getNumPartitions() < num_cores
    is_small = estimate_size_bytes(df) < num_cores * SMALL_TABLE_BYTES_PER_CORE
    return is_small and len(df.inputFiles()) < num_cores


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read multiline CSV, matching columns by name and failing on malformed records."""
    options = {"header": True, "multiLine": True, "escape": '"'}
    declared_types = {field.name: field.dataType for field in schema}
    header = spark.read.csv(path, **options).columns
    read_schema = _build_schema(
        **{name: declared_types.get(name, StringType()) for name in header}
    )
    return spark.read.csv(
        path, read_schema, enforceSchema=False, mode="FAILFAST", **options
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    allowed_casts = (
        (IntegralType, IntegralType),
        (NumericType, FractionalType),
        (TimestampType, TimestampNTZType),
    )
    return actual == expected or any(
        isinstance(actual, source) and isinstance(expected, target)
        for source, target in allowed_casts
    )
