"""Convert between Arrow batches of vectors and dense or sparse numpy matrices."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Dense rows gathered per chunk of a sparse matrix product, sized to fit in the CPU cache.
_GATHER_CHUNK_ROWS = 600

# At or above this fraction of non-zero entries, dense multiplication is faster than sparse.
_DENSITY_THRESHOLD = 0.02
_DENSE_CHUNK_CELLS = 1 << 22

_ENTRY_DTYPE = np.dtype([("column", np.int32), ("value", np.float32)])


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix. Every list must have ``width`` elements."""
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


class SparseRows(NamedTuple):
    """A sparse matrix with ``height`` rows in coordinate (COO) format, sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Array) -> "SparseRows":
        lengths = pc.binary_length(packed).to_numpy() // _ENTRY_DTYPE.itemsize
        entries = np.frombuffer(b"".join(packed.to_pylist()), _ENTRY_DTYPE)
        rows = np.repeat(np.arange(len(packed), dtype=np.int32), lengths)
        return cls(len(packed), rows, entries["column"], entries["value"])

    @classmethod
    def from_structs(cls, structs: pa.Array) -> "SparseRows":
        columns = structs.field("columns")
        values = structs.field("values")
        lengths = pc.list_value_length(columns).to_numpy()
        rows = np.repeat(np.arange(len(structs), dtype=np.int32), lengths)
        return cls(
            len(structs),
            rows,
            columns.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def pack(self) -> pa.Array:
        """Serialize each row to bytes, which Spark can store and return without per-entry overhead."""
        entries = np.empty(len(self.values), _ENTRY_DTYPE)
        entries["column"], entries["value"] = self.columns, self.values
        offsets = (self.bounds() * _ENTRY_DTYPE.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries)]
        return pa.Array.from_buffers(pa.binary(), self.height, buffers)

    def to_structs(self) -> pa.Array:
        """Convert each row to a struct with the list fields ``columns`` and ``values``."""
        offsets = self.bounds().astype(np.int32)
        fields = {"columns": self.columns.astype(np.int32), "values": self.values}
        list_arrays = [
            pa.ListArray.from_arrays(offsets, field) for field in fields.values()
        ]
        return pa.StructArray.from_arrays(list_arrays, list(fields))

    def only(self, mask: np.ndarray) -> "SparseRows":
        """Filter the entries by a boolean mask, preserving the row count."""
        indices = np.flatnonzero(mask)
        return SparseRows(
            self.height, self.rows[indices], self.columns[indices], self.values[indices]
        )

    def with_columns(self, columns: np.ndarray, dense: np.ndarray) -> "SparseRows":
        """Insert a ``dense`` matrix at ``columns``, which must be ascending and have no entries yet."""
        nnz = len(self.values)
        is_new = np.ones(len(self.values) + dense.size, bool)
        num_inserted_before = self.rows * np.int64(len(columns)) + columns.searchsorted(
            self.columns
        )
        is_new[np.arange(nnz) + num_inserted_before] = False

        def merge(existing: np.ndarray, new: np.ndarray) -> np.ndarray:
            merged = np.empty(len(is_new), existing.dtype)
            merged[~is_new], merged[is_new] = (
                existing,
                np.broadcast_to(new, dense.shape).ravel(),
            )
            return merged

        new_entries = (np.arange(self.height)[:, None], columns, dense)
        return SparseRows(self.height, *map(merge, self[1:], new_entries))

    def transposed(self, width: int) -> "SparseRows":
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(width)), kind="stable"
        )
        return SparseRows(
            width, self.columns[order], self.rows[order], self.values[order]
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of entries."""
        offsets = self.bounds()
        lengths = np.diff(offsets)
        values = self.values.astype(dense.dtype, copy=False)
        product = np.zeros((self.height, dense.shape[1]), dense.dtype)
        for length in np.unique(lengths[lengths > 0]):
            row_indices = np.flatnonzero(lengths == length)
            entry_indices = offsets[row_indices, None] + np.arange(length)
            weights = values[entry_indices][:, None, :]
            columns = self.columns[entry_indices]
            chunk_size = max(1, _GATHER_CHUNK_ROWS // length)
            for start in range(0, len(row_indices), chunk_size):
                chunk = slice(start, start + chunk_size)
                product[row_indices[chunk]] = (
                    weights[chunk] @ dense.take(columns[chunk], axis=0)
                )[:, 0]
        return product

    def gram_times(self, dense: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ A @ dense``, where ``A`` is this matrix."""
        width = len(dense)
        if len(self.values) < _DENSITY_THRESHOLD * self.height * width:
            return self.transposed(width).times(self.times(dense))
        offsets = self.bounds()
        chunk_size = max(1, _DENSE_CHUNK_CELLS // width)
        product = np.zeros_like(dense)
        buffer = np.zeros(chunk_size * width, dense.dtype)
        for start in range(0, self.height, chunk_size):
            end = min(start + chunk_size, self.height)
            entry_slice = slice(offsets[start], offsets[end])
            flat_indices = (self.rows[entry_slice] - start) * width + self.columns[
                entry_slice
            ]
            buffer.fill(0)
            buffer[flat_indices] = self.values[entry_slice]
            block = buffer.reshape(chunk_size, width)[: end - start]
            product += block.T @ (block @ dense)
        return product

    def bounds(self) -> np.ndarray:
        """Return the CSR row offsets: the start of each row, followed by the end of the last."""
        return np.searchsorted(
            self.rows, np.arange(self.height + 1, dtype=self.rows.dtype)
        )
