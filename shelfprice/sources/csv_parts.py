"""Read a large CSV file in parallel, with support for multiline records.

A task that starts in the middle of a file cannot tell whether it is inside a quoted field. Each
chunk is therefore scanned first for its quote count and its first record boundary in both cases.
The parity of the cumulative quote count then determines which boundary applies.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    lead,
    least,
    lit,
    sequence,
    when,
)

from shelfprice.session import materialize
from shelfprice.sources.task_files import open_folder

_LINE_FROM_OUTSIDE_QUOTES = re.compile(rb'(?:[^"\n]++|"[^"]*+")*+\n')
_LINE_FROM_INSIDE_QUOTES = re.compile(rb'[^"]*+"' + _LINE_FROM_OUTSIDE_QUOTES.pattern)


def split_at_record_boundaries(files: DataFrame, part_bytes: int) -> DataFrame:
    """Split files (``path``, ``length``) into record-aligned byte ranges (``start``, ``end``)."""

    def scan_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, data in _read_byte_ranges(batches):
            matches = (
                pattern.match(data)
                for pattern in (_LINE_FROM_OUTSIDE_QUOTES, _LINE_FROM_INSIDE_QUOTES)
            )
            boundaries = pa.array(
                [[match and match.end() for match in matches]], pa.list_(pa.int64())
            )
            yield row.append_column("quotes", [data.count(b'"')]).append_column(
                "cuts", boundaries
            )

    start, length = col("start"), col("length")
    offsets = explode(sequence(lit(0), length - 1, lit(part_bytes)))
    chunks = files.select("path", "length", offsets.alias("start"))
    chunks = _repartition_one_row_per_task(
        chunks.withColumn("end", least(start + part_bytes, length))
    )
    schema = f"{chunks.schema.toNullable().toDDL()}, quotes long, cuts array<long>"
    chunk_stats = materialize(chunks.mapInArrow(scan_chunks, schema))

    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("start")
    quotes_before = F.sum("quotes").over(ordered_window) - col("quotes")
    # Treat an unclosed final quote as a literal character.
    in_quotes = (quotes_before % 2 == 1) & (
        quotes_before < F.sum("quotes").over(file_window)
    )
    boundary = when(start == 0, 0).otherwise(start + get("cuts", in_quotes.cast("int")))
    parts = chunk_stats.select("path", "length", boundary.alias("start")).dropna()
    end = coalesce(lead(start).over(ordered_window), length)
    return parts.select("path", start, end.alias("end"))


def with_csv_text(parts: DataFrame) -> DataFrame:
    """Read each part's byte range into a ``csv_text`` column."""

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            row.append_column("csv_text", [data])
            for row, data in _read_byte_ranges(batches)
        )

    schema = f"{parts.schema.toNullable().toDDL()}, csv_text binary"
    parts_with_bytes = _repartition_one_row_per_task(parts).mapInArrow(
        read_parts, schema
    )
    return parts_with_bytes.withColumn("csv_text", col("csv_text").cast("string"))


def _repartition_one_row_per_task(parts: DataFrame) -> DataFrame:
    return parts.repartition(max(parts.count(), 1))


def _read_byte_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, bytes]]:
    """Yield each row as a single-row batch with the bytes of ``path`` from ``start`` to ``end``."""
    for batch in batches:
        for row_index, part in enumerate(batch.to_pylist()):
            folder, _, file_name = part["path"].rpartition("/")
            with open_folder(folder).open(file_name) as file:
                data = file.read_at(part["end"] - part["start"], part["start"])
            yield batch.slice(row_index, 1), data
