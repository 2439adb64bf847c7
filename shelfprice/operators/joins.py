"""Joins that stay balanced when one key holds a large share of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from shelfprice.session import materialize, task_slots

BROADCAST_BYTES = 64 << 20

# A key outside the most frequent HOT_KEYS holds less than that fraction of the rows.
HOT_KEYS = 10_000

_ROW_OVERHEAD_BYTES = 32


def make_unique_column_name(name: str, *tables: DataFrame) -> str:
    """A name for a working column that none of ``tables`` has."""
    taken = {column.lower() for table in tables for column in table.columns}
    while name in taken:
        name = f"_{name}"
    return name


def fits_broadcast(table: DataFrame) -> bool:
    """Measure whether ``table`` is small enough to send to every executor. Runs one job."""
    sizes = (
        _estimate_value_bytes(col(field.name), field.dataType) for field in table.schema
    )
    row_bytes = sum(sizes, lit(_ROW_OVERHEAD_BYTES))
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """For joins on evenly spread keys, where a table that is too large can simply be shuffled."""
    return broadcast(table) if fits_broadcast(table) else table


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    backlog: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, however skewed in ``key``, to a ``table`` with few rows per key.

    A table that measures small is broadcast. Otherwise the rows with the most frequent keys are
    joined apart, and the rest shuffle evenly. The entries of those keys are broadcast if they in
    turn measure small, and else repeated for a salted join. The table is read more than once;
    materialize it first if it is costly. ``how`` is left, inner or semi. If ``rows`` is a stream,
    its frequent keys are taken from a ``backlog`` of the same rows.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), key, how)

    hot_key, size = (
        make_unique_column_name(name, rows, table) for name in ("hot_key", "key_rows")
    )
    counts = (
        (rows if backlog is None else backlog).groupBy(col(key).alias(hot_key)).count()
    )
    frequent = counts.orderBy(desc("count"), hot_key).limit(HOT_KEYS)
    hot_keys = broadcast(materialize(frequent.withColumnRenamed("count", size)))
    is_hot = col(key).eqNullSafe(col(hot_key))
    hot_rows, hot_entries = (
        side.join(hot_keys, is_hot, "semi") for side in (rows, table)
    )
    cold = rows.join(hot_keys, is_hot, "anti").join(table, key, how)
    if fits_broadcast(hot_entries):
        return hot_rows.join(broadcast(hot_entries), key, how).unionByName(cold)

    # Each key gets as many salts as it takes tasks to hold its rows.
    salt = make_unique_column_name("salt", rows, table)
    task_rows = (hot_keys.agg(F.sum(size)).first()[0] or 1) / task_slots(
        rows.sparkSession
    )
    salts = ceil(col(size) / task_rows)
    salted = rows.join(hot_keys, is_hot).withColumn(
        salt, pmod(xxhash64(_serialize_row()), salts)
    )
    repeated = table.join(hot_keys, is_hot).withColumn(
        salt, explode(sequence(lit(0), salts - 1))
    )
    hot = salted.drop(hot_key, size).join(
        repeated.drop(hot_key, size), [key, salt], how
    )
    return hot.drop(salt).unionByName(cold)


def _serialize_row() -> Column:
    """The whole row in a form that can be hashed, which a map column cannot."""
    return struct("*").cast("string")


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    slot = lit(8).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        return slot + coalesce(octet_length(value), lit(0))
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            slot,
        )
    if isinstance(kind, ArrayType):
        items = aggregate(
            value,
            slot,
            lambda size, x: size + _estimate_value_bytes(x, kind.elementType),
        )
        return coalesce(items, slot)
    return slot
