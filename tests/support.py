"""Shared test helpers for loading sample data, building input tables and comparing results."""

import math
import os
import struct
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfprice.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf

LISTINGS_SCHEMA = pa.schema(
    {
        "listing_id": pa.int64(),
        **dict.fromkeys(["title", "description", "bullet_points"], pa.string()),
        **dict.fromkeys(["brand", "category"], pa.string()),
        **dict.fromkeys(["feature1", "feature2", "feature3", "price"], pa.float64()),
    }
)


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_pandas(data_dir: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def filter_priced_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf[np.isfinite(pdf.price) & (pdf.price >= 0)]


def to_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = LISTINGS_SCHEMA if name == "listings" else to_arrow_schema(SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each table's row tuples to a Parquet file and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def current_version_dir(output_dir: Path) -> Path:
    """Return the latest complete version in a local output directory."""
    return max(marker.parent for marker in Path(output_dir).glob("v*/_COMPLETE"))


def read_csv_folder(folder: Path) -> pd.DataFrame:
    parts = map(pd.read_csv, sorted(folder.glob("*.csv")))
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def smape(predicted, actual) -> float:
    """Compute SMAPE in NumPy, with both inputs floored at 0.01."""
    predicted = np.maximum(predicted, 0.01)
    actual = np.maximum(actual, 0.01)
    return float(np.mean(200 * np.abs(predicted - actual) / (predicted + actual)))


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if name in query and path.exists():
                # Load into a table instead of a view, because Parquet statistics ignore NaN.
                conn.from_arrow(pq.read_table(path)).create(name)
        return conn.sql(query).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert _column_types(actual) == _column_types(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        mismatches = {
            name: (value, expected_row[name])
            for name, value in actual_row.items()
            if not _is_close(value, expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def encode_png(pixels: np.ndarray, filters: Sequence[int] = (0,)) -> bytes:
    """Encode an 8-bit image with 1, 3 or 4 channels as PNG, cycling ``filters`` by scanline."""
    height, width, channels = pixels.shape
    padded = np.pad(pixels.astype(int), ((1, 0), (1, 0), (0, 0)))
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    up_left = padded[:-1, :-1]
    d_left, d_up, d_up_left = (
        abs(left + up - up_left - pixel) for pixel in (left, up, up_left)
    )
    paeth = np.where(
        (d_left <= d_up) & (d_left <= d_up_left),
        left,
        np.where(d_up <= d_up_left, up, up_left),
    )
    predictors = [np.zeros_like(left), left, up, (left + up) // 2, paeth]
    scanlines = b""
    for y in range(height):
        filter_type = filters[y % len(filters)]
        scanlines += (
            bytes([filter_type])
            + ((pixels[y] - predictors[filter_type][y]) % 256)
            .astype(np.uint8)
            .tobytes()
        )

    def encode_chunk(chunk_type: bytes, body: bytes) -> bytes:
        checksum = zlib.crc32(chunk_type + body)
        return (
            struct.pack(">I", len(body))
            + chunk_type
            + body
            + struct.pack(">I", checksum)
        )

    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    data = zlib.compress(scanlines)
    chunks = [
        (b"IHDR", header),
        (b"IDAT", data[:7]),
        (b"IDAT", data[7:]),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(encode_chunk(*chunk) for chunk in chunks)


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(ours, list) and isinstance(theirs, list):
        return len(ours) == len(theirs) and all(map(_is_close, ours, theirs))
    return ours == theirs
