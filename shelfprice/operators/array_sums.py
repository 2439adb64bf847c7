"""Distributed summation of fixed-size arrays, used for linear algebra on tall matrices."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfprice.session import estimate_size_bytes, task_slots

CHUNK_LENGTH = 1 << 17
TASK_BYTES = 256 << 20

_CHUNK_SCHEMA = "chunk int, numbers binary"


def sum_over_batches(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Sum ``map_fn(batch)``, an array of ``shape``, over all Arrow batches of ``df``."""

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        acc += map_fn(batch)

    return accumulate_over_batches(df, accumulate, shape, dtype)


def accumulate_over_batches(
    df: DataFrame,
    accumulate_fn: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Sum ``df`` into an array of ``shape``; ``accumulate_fn(acc, batch)`` adds a batch in place.

    Each task computes a partial sum. The partial sums are split into chunks and shuffled by chunk
    ID, so the merge also runs in parallel and only the final array is collected. Sums use double
    precision; ``dtype`` is the serialization and result type. Because each task emits a full array,
    small partitions are coalesced, up to ``TASK_BYTES`` per task.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = None
        for batch in batches:
            if acc is None:
                acc = np.zeros(shape)
            accumulate_fn(acc, batch)
        if acc is not None:
            flat = acc.ravel()
            for chunk_id, start in enumerate(range(0, flat.size, CHUNK_LENGTH)):
                yield _serialize_chunk(
                    chunk_id, flat[start : start + CHUNK_LENGTH], dtype
                )

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for chunk_id, values in _deserialize_chunks(batch, dtype):
                if chunk_id in totals:
                    totals[chunk_id] += values
                else:
                    totals[chunk_id] = values.astype(np.float64)
        for chunk_id, values in totals.items():
            yield _serialize_chunk(chunk_id, values, dtype)

    size = math.prod(shape)
    n_slots = task_slots(df.sparkSession)
    n_partitions = min(
        max(2 * n_slots, estimate_size_bytes(df) // TASK_BYTES), 2**31 - 1
    )
    summed_df = (
        df.coalesce(n_partitions)
        .mapInArrow(sum_partition, _CHUNK_SCHEMA)
        .repartition(min(n_slots, size // CHUNK_LENGTH + 1), "chunk")
        .mapInArrow(merge_chunks, _CHUNK_SCHEMA)
    )
    result = np.zeros(size, dtype)
    for chunk_id, values in _deserialize_chunks(summed_df.toArrow(), dtype):
        result[chunk_id * CHUNK_LENGTH : (chunk_id + 1) * CHUNK_LENGTH] = values
    return result.reshape(shape)


def _serialize_chunk(chunk_id: int, values: np.ndarray, dtype: type) -> pa.RecordBatch:
    data = values.astype(dtype, copy=False).tobytes()
    return pa.record_batch(
        {"chunk": pa.array([chunk_id], pa.int32()), "numbers": pa.array([data])}
    )


def _deserialize_chunks(
    chunks: pa.RecordBatch | pa.Table, dtype: type
) -> Iterator[tuple[int, np.ndarray]]:
    for chunk_id, payload in zip(
        chunks["chunk"].to_pylist(), chunks["numbers"], strict=True
    ):
        yield chunk_id, np.frombuffer(payload.as_buffer(), dtype)
