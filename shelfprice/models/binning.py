"""Feature binning and histograms over row blocks whose cost scales with their non-zero entries.

Bins are numbered consecutively across all features, and this global bin index is called a cell. A
histogram holds ascending cells and one complex sum per cell: the real part is the sum of a value,
and the imaginary part is the row count.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfprice.functions.matrices import SparseRows

# Approximate sample size for the quantile bin edges, as in Spark ML. All rows are then binned.
QUANTILE_ROWS = 10_000

# At or above this fraction of non-zero values, a feature is faster to process in dense form.
_DENSE_FEATURE_FRACTION = 0.3

# At or above this fraction of selected rows, also summing the rest is faster than filtering.
_UNSELECTED_FRACTION = 0.7

# Up to this many table slots per entry, accumulating into a dense table is faster than sorting.
_TABLE_PLACES = 3

# Up to this size (groups times needed cells), a task accumulates all its blocks in one table.
_TASK_TABLE_CELLS = 1 << 21

# Approximate entries per chunk, so that their values stay in the CPU cache while being summed.
_STEP_ENTRIES = 1 << 15

Histogram = tuple[np.ndarray, np.ndarray]


class Bins(NamedTuple):
    """Each cell's feature and upper edge, and each feature's first cell and cell containing 0."""

    owners: np.ndarray
    limits: np.ndarray
    first: np.ndarray
    zero: np.ndarray
    is_common: np.ndarray

    def cells_of(self, inputs: SparseRows) -> np.ndarray:
        if not np.isfinite(inputs.values).all():
            raise ValueError("model inputs must be finite")
        cells = self.first[inputs.columns]
        last = self.first[inputs.columns + 1] - 1
        for bit in reversed(range(int(np.diff(self.first).max() - 1).bit_length())):
            edges = self.limits[np.minimum(cells + (1 << bit) - 1, last)]
            cells += (inputs.values > edges).astype(np.int32) << bit
        return cells


def find_bins(df: DataFrame, n_rows: int, width: int, bins: int, seed: int) -> Bins:
    """Compute up to ``bins`` quantile bins for each feature of the sparse ``inputs`` column."""
    fraction = min(1.0, max(bins * bins, QUANTILE_ROWS) / n_rows)
    sample = (
        df.select("inputs").sample(fraction, seed).toArrow()["inputs"].combine_chunks()
    )
    inputs = SparseRows.from_structs(sample)
    by_feature = inputs.only(inputs.values != 0).transposed(width)
    features = by_feature.rows
    values = by_feature.values
    bounds = by_feature.bounds()
    counts = np.diff(bounds)
    # Most features are indicators, with a single threshold at half their non-zero value. A feature
    # too rare to appear in the sample can still be distinguished from its zeros.
    indicator_values = np.zeros(width)
    indicator_values[features] = values
    is_indicator = (counts < len(sample)) | (counts == 0)
    is_indicator[features[values != indicator_values[features]]] = False
    edges = list(np.column_stack([indicator_values / 2, np.full(width, np.inf)]))
    for feature in np.flatnonzero(~is_indicator):
        feature_values = values[bounds[feature] : bounds[feature + 1]]
        edges[feature] = np.append(
            _thresholds(feature_values, len(sample), bins), np.inf
        )
    sizes, edges = [len(feature_edges) for feature_edges in edges], np.concatenate(
        edges
    )
    first = np.cumsum([0, *sizes], dtype=np.int32)
    return Bins(
        np.repeat(np.arange(width), sizes),
        edges,
        first,
        first[:-1] + np.add.reduceat(edges < 0, first[:-1], dtype=np.int32),
        counts >= _DENSE_FEATURE_FRACTION * len(sample),
    )


def merge_bins(binnings: Sequence[Bins]) -> tuple[Bins, list[np.ndarray]]:
    """Union the bin edges; return the merged bins and the merged cell each input cell ends in."""
    keys = np.concatenate([bins.owners for bins in binnings]).astype(complex)
    keys.imag = np.concatenate([bins.limits for bins in binnings])
    keys, inverse = np.unique(keys, return_inverse=True)
    cell_features = keys.real.astype(np.intp)
    features = np.arange(len(binnings[0].first))
    first = cell_features.searchsorted(features).astype(np.int32)
    zero = keys.searchsorted(features[:-1]).astype(np.int32)
    merged = Bins(cell_features, keys.imag.copy(), first, zero, binnings[0].is_common)
    return merged, np.split(
        inverse, np.cumsum([len(bins.limits) for bins in binnings])[:-1]
    )


def _thresholds(values: np.ndarray, n_rows: int, bins: int) -> np.ndarray:
    distinct, counts = np.unique(values, return_counts=True)
    if n_zeros := n_rows - counts.sum():
        order = np.argsort(np.append(distinct, 0), kind="stable")
        distinct = np.append(distinct, 0)[order]
        counts = np.append(counts, n_zeros)[order]
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= bins:
        return midpoints
    steps = np.arange(1, bins)
    indices = np.searchsorted(
        (counts.cumsum() - counts / 2)[1:], steps * n_rows / bins, "right"
    )
    indices = np.maximum.accumulate(indices - steps) + steps
    return midpoints[indices[indices < len(midpoints)]]


class BinnedRows(NamedTuple):
    """A block of binned rows. ``common`` holds one array of bin indices per dense feature.

    Sparse features are stored by cell: ``members[starts[i]:starts[i + 1]]`` are the rows in
    ``cells[i]``, and the cell containing a feature's 0 is omitted. ``by_row`` is an optional
    row-major copy of these entries: each row's byte offset, and each entry's index into ``cells``.
    """

    first: np.ndarray
    zero: np.ndarray
    common_features: np.ndarray
    common: np.ndarray
    cells: np.ndarray
    starts: np.ndarray
    members: np.ndarray
    by_row: tuple[np.ndarray, np.ndarray] | None = None

    def listed_by_row(self) -> "BinnedRows":
        indices = np.arange(len(self.cells), dtype=np.min_scalar_type(len(self.cells)))
        indices = indices.repeat(np.diff(self.starts)).take(
            np.argsort(self.members, kind="stable")
        )
        row_bytes = (
            np.bincount(self.members, minlength=self.common.shape[1]) * indices.itemsize
        )
        offsets = np.cumulative_sum(row_bytes, dtype=np.int32, include_initial=True)
        return self._replace(by_row=(offsets, indices))

    def leaves(self, splits: Sequence[tuple]) -> np.ndarray:
        """Return each row's leaf index, tracking membership as bitmasks until the last split."""
        n_rows = self.common.shape[1]
        leaf_ids = np.arange(len(splits) + 1)
        masks = np.full((len(leaf_ids), (n_rows + 7) // 8), 255, np.uint8)
        for split, child, exceeds in zip(
            splits, masks[1:], self._exceeding(splits), strict=True
        ):
            np.bitwise_and(masks[split[0]], exceeds, out=child)
            masks[split[0]] ^= child
        leaves = np.zeros(n_rows, np.min_scalar_type(len(splits)))
        for bit in reversed(range(len(splits).bit_length())):
            has_bit = np.bitwise_or.reduce(masks[leaf_ids & (1 << bit) > 0])
            leaves += leaves + np.unpackbits(has_bit, count=n_rows)
        return leaves

    def _exceeding(self, splits: Sequence[tuple]) -> Iterator[np.ndarray]:
        """Yield, for each split, a bitmask of the rows whose value falls in a higher cell."""
        features, cells = (
            np.array([split[1:3] for split in splits], np.int32).reshape(-1, 2).T
        )
        dense_ids = self.common_features.searchsorted(features)
        dense_ids[np.append(self.common_features, -1)[dense_ids] != features] = -1
        zero_exceeds = self.zero[features] > cells
        bounds = self.cells.searchsorted(
            [cells + 1, self.first[features + ~zero_exceeds]]
        )
        fields = [
            dense_ids,
            cells - self.first[features],
            zero_exceeds,
            *np.sort(self.starts[bounds], 0),
        ]
        for dense_id, split_bin, is_inverted, start, end in np.transpose(
            fields
        ).tolist():
            if dense_id >= 0:
                yield np.packbits(self.common[dense_id] > split_bin)
            else:
                is_member = np.zeros(self.common.shape[1], bool)
                is_member[self.members[start:end].astype(np.intp)] = True
                yield ~np.packbits(is_member) if is_inverted else np.packbits(is_member)

    def add_to(
        self,
        table: np.ndarray,
        columns: np.ndarray,
        groups: np.ndarray,
        values: np.ndarray,
    ) -> None:
        """Add ``values`` to ``table[group, columns[cell]]``, skipping groups beyond the table."""
        (count, width), max_bins = table.shape, int(np.diff(self.first).max())
        sums = _sum_by_bin(self.common, max_bins, groups, count, values)
        first_cells = np.append(self.first[self.common_features], self.first[-1])
        cols = columns.take(first_cells[:, None] + np.arange(max_bins), mode="clip")
        np.add.at(
            table.ravel(),
            np.add.outer(np.arange(count) * width, cols).ravel(),
            sums.ravel(),
        )

        (offsets, indices), cols = self.by_row, columns.take(self.cells)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(indices)]
        row_entries = pa.Array.from_buffers(pa.binary(), len(groups), buffers)
        selected = np.flatnonzero(groups < count)
        selected = selected.take(np.argsort(groups.take(selected), kind="stable"))
        chunk_size = _STEP_ENTRIES * len(groups) // max(len(indices), 1) + 1
        for start in range(0, len(selected), chunk_size):
            rows = selected[start : start + chunk_size]
            lengths = (offsets.take(rows + 1) - offsets.take(rows)) // indices.itemsize
            entries = np.frombuffer(
                row_entries.take(rows).buffers()[2], indices.dtype, lengths.sum()
            )
            targets = cols.take(entries)
            targets += (groups.take(rows).astype(np.intp) * width).repeat(lengths)
            np.add.at(table.ravel(), targets, (values.take(rows) + 1j).repeat(lengths))

    def histograms(
        self, groups: np.ndarray, count: int, values: np.ndarray
    ) -> list[Histogram]:
        """Return partial histograms of ``values`` for the row ``groups`` below ``count``.

        Groups occupy consecutive cell ranges, each ending with a cell for the group's total.
        """
        stride = int(self.first[-1]) + 1
        offsets = np.arange(count) * stride
        max_bins = int(np.diff(self.first).max())
        sums = _sum_by_bin(self.common, max_bins, groups, count, values)
        first_cells = np.append(self.first[self.common_features], stride - 1)
        cells = offsets[:, None, None] + first_cells[:, None] + np.arange(max_bins)
        zero_bins = np.append(self.zero[self.common_features], -1) - first_cells
        mask = (sums.imag > 0) & (np.arange(max_bins) != zero_bins[:, None])
        return [(cells[mask], sums[mask]), self._rare_histograms(groups, count, values)]

    def _rare_histograms(
        self, groups: np.ndarray, count: int, values: np.ndarray
    ) -> Histogram:
        stride = int(self.first[-1]) + 1
        is_selected = groups < count
        if count == 1 and np.count_nonzero(is_selected) >= _UNSELECTED_FRACTION * len(
            groups
        ):
            return self._sums_by_cell((values + 1j) * is_selected)
        rows, lengths = self.members, np.diff(self.starts)
        if not is_selected.all():
            entry_mask = is_selected.take(rows)
            lengths = np.add.reduceat(
                entry_mask.view(np.uint8), self.starts[:-1], dtype=rows.dtype
            )
            rows = rows.compress(entry_mask)
            lengths = lengths.astype(np.intp)
        nonempty = np.flatnonzero(lengths > 0)
        cells = self.cells.take(nonempty).astype(np.intp)
        lengths = lengths.take(nonempty)
        if count == 1:
            totals = np.add.reduceat(values.take(rows), lengths.cumsum() - lengths)
            return cells, totals + 1j * lengths

        rows = rows.astype(np.intp)
        cells = np.repeat(cells, lengths)
        cells += (groups.astype(np.intp) * stride).take(rows)
        if count * stride <= _TABLE_PLACES * len(rows):
            return _build_histogram([(cells, (values + 1j).take(rows))], count * stride)
        order = np.argsort(groups.take(rows), kind="stable")
        cells, rows = cells.take(order), rows.take(order)
        runs = run_starts(cells)
        totals = np.add.reduceat(values.take(rows), runs) + 1j * np.diff(
            runs, append=len(rows)
        )
        return cells.take(runs), totals

    def _sums_by_cell(self, weights: np.ndarray) -> Histogram:
        sums = np.empty(len(self.cells), complex)
        for low, high in pairwise(
            [*run_starts(self.starts[:-1] // _STEP_ENTRIES), len(sums)]
        ):
            chunk = weights.take(self.members[self.starts[low] : self.starts[high]])
            sums[low:high] = np.add.reduceat(
                chunk, self.starts[low:high] - self.starts[low]
            )
        nonempty = np.flatnonzero(sums.imag > 0)
        return self.cells.take(nonempty).astype(np.intp), sums.take(nonempty)


class GroupHistograms:
    """Accumulates histograms for ``count`` groups from blocks that may be binned more finely.

    ``cells`` maps each block cell to a histogram cell. ``owners`` maps each histogram cell to its
    feature, with -1 for cells containing 0 and -2 for the final (total) cell. ``features`` holds a
    bitmask of the features each group needs, or is None to keep all features.
    """

    def __init__(
        self,
        cells: np.ndarray,
        owners: np.ndarray,
        count: int,
        features: list[np.ndarray] | None,
    ):
        self.cells = cells
        self.owners = owners
        self.count = count
        self.features = features
        self.parts, self.table = [], None

    def add(self, block: BinnedRows, groups: np.ndarray, values: np.ndarray) -> None:
        if block.by_row and self.features and self.table is None and not self.parts:
            self._start_table_if_small()
        if self.table is None:
            self.parts = [
                merge_histograms(
                    self.parts + block.histograms(groups, self.count, values)
                )
            ]
        else:
            block.add_to(self.table, self.columns, groups, values)

    def histograms(self) -> Iterator[Histogram]:
        """Yield one histogram per group, or nothing if no block was added."""
        unfiltered = self._from_parts() if self.table is None else self._from_table()
        for group, (cells, sums) in enumerate(unfiltered):
            cell_features = self.owners.take(cells)
            is_needed = (
                _is_needed(self.features[group], cell_features)
                if self.features
                else cell_features != -1
            )
            needed = np.flatnonzero(is_needed)
            yield cells.take(needed), sums.take(needed)

    def _start_table_if_small(self) -> None:
        needed = np.flatnonzero(
            _is_needed(np.bitwise_or.reduce(self.features), self.owners)
        )
        if self.count * len(needed) <= _TASK_TABLE_CELLS:
            # Cells that no group needs map to an extra last column, which is discarded.
            columns = np.full(len(self.owners), len(needed))
            columns[needed] = np.arange(len(needed))
            self.needed, self.columns = needed.astype(np.int32), columns.take(
                self.cells
            )
            self.table = np.zeros((self.count, len(needed) + 1), complex)

    def _from_table(self) -> Iterator[Histogram]:
        for sums in self.table[:, :-1]:
            nonempty = np.flatnonzero(sums.imag > 0)
            yield self.needed.take(nonempty), sums.take(nonempty)

    def _from_parts(self) -> Iterator[Histogram]:
        stride = len(self.cells)
        for cells, sums in self.parts:
            bounds = cells.searchsorted(np.arange(self.count + 1) * stride)
            for group, (start, end) in enumerate(pairwise(bounds)):
                histogram = (
                    self.cells.take(cells[start:end] - group * stride),
                    sums[start:end],
                )
                yield (
                    histogram
                    if np.diff(histogram[0]).all()
                    else merge_histograms([histogram])
                )


def _is_needed(feature_mask: np.ndarray, cell_features: np.ndarray) -> np.ndarray:
    return np.append(np.unpackbits(feature_mask).view(bool), [True, False]).take(
        cell_features
    )


def move_rows(
    leaves: np.ndarray, old_leaf: int, new_leaf: int, mask: np.ndarray
) -> None:
    """Reassign the masked rows of ``old_leaf`` to the higher-numbered ``new_leaf``, in place."""
    should_move = (leaves == old_leaf) & mask
    leaves += should_move.view(np.uint8) * leaves.dtype.type(new_leaf - old_leaf)


def _sum_by_bin(
    dense: np.ndarray, bins: int, groups: np.ndarray, count: int, values: np.ndarray
) -> np.ndarray:
    """Sum by group, dense feature and bin. An extra feature has the group total in its first bin.

    With enough rows, features are summed in pairs into a joint histogram. Its marginals give the
    sums for both features with half the additions.
    """
    selected = np.flatnonzero(groups < count)
    n_tables = count + 1
    if len(selected) < _UNSELECTED_FRACTION * len(groups):
        dense, groups, values = (
            array.take(selected, -1) for array in (dense, groups, values)
        )
        n_tables = count
    offsets = groups.astype(np.intp) * bins
    weights = values + 1j
    sums = np.zeros((len(dense) + 1, n_tables, bins), complex)
    n_paired = len(dense) // 2 * 2 if len(groups) >= 2 * n_tables * bins**2 else 0
    if n_paired:
        joint = np.empty((n_tables, bins, bins), complex)
        joint_offsets = offsets.astype(np.min_scalar_type(joint.size))
        for i in range(0, n_paired, 2):
            joint.fill(0)
            codes = (joint_offsets + dense[i]) * joint_offsets.dtype.type(bins) + dense[
                i + 1
            ]
            np.add.at(joint.ravel(), codes.astype(np.intp), weights)
            sums[i], sums[i + 1] = joint.sum(axis=2), joint.sum(axis=1)
    for feature_sums, feature_bins in zip(
        sums[n_paired:], [*dense[n_paired:], 0], strict=True
    ):
        np.add.at(feature_sums.ravel(), offsets + feature_bins, weights)
    return sums.swapaxes(0, 1)[:count]


def build_binned_rows(bins: Bins, lengths: np.ndarray, cells: np.ndarray) -> BinnedRows:
    """Build a block from the flattened ``cells`` and the per-row entry counts in ``lengths``."""
    n_rows = len(lengths)
    features = bins.owners[cells]
    rows = np.repeat(np.arange(n_rows, dtype=np.min_scalar_type(n_rows)), lengths)
    dense_features = np.flatnonzero(bins.is_common)
    is_dense = bins.is_common[features]
    dense = np.empty(
        (len(dense_features), n_rows), np.min_scalar_type(np.diff(bins.first).max())
    )
    dense[:] = (bins.zero - bins.first[:-1])[dense_features, None]
    dense_ids = (bins.is_common.cumsum() - 1)[features[is_dense]]
    dense[dense_ids, rows[is_dense]] = (cells - bins.first[features])[is_dense]

    is_sparse = ~is_dense & (cells != bins.zero[features])
    sparse = _group_rows_by_cell(cells[is_sparse], rows[is_sparse])
    return BinnedRows(bins.first, bins.zero, dense_features, dense, *sparse)


def concat_binned_rows(blocks: Sequence[BinnedRows]) -> BinnedRows:
    """Concatenate ``blocks`` into a single block, preserving row order."""
    if len(blocks) == 1:
        return blocks[0]
    offsets = np.cumsum([0, *(block.common.shape[1] for block in blocks)])
    offsets = offsets.astype(np.min_scalar_type(offsets[-1]))[:-1]
    cells = np.concatenate(
        [np.repeat(block.cells, np.diff(block.starts)) for block in blocks]
    )
    rows = np.concatenate(
        [block.members + offset for block, offset in zip(blocks, offsets, strict=True)]
    )
    dense = np.hstack([block.common for block in blocks])
    return BinnedRows(*blocks[0][:3], dense, *_group_rows_by_cell(cells, rows))


def _group_rows_by_cell(cells: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct cells, their start offsets, and the row indices sorted by cell."""
    pairs = np.sort(cells.astype(np.int64) << 32 | rows)
    cells = (pairs >> 32).astype(np.int32)
    runs = run_starts(cells)
    return (
        cells[runs],
        np.append(runs, len(cells)).astype(np.int32),
        pairs.astype(rows.dtype),
    )


def merge_histograms(histograms: Sequence[Histogram]) -> Histogram:
    n_cells = max(
        (int(cells[-1]) + 1 for cells, _ in histograms if len(cells)), default=0
    )
    if n_cells <= _TABLE_PLACES * sum(len(cells) for cells, _ in histograms):
        return _build_histogram(histograms, n_cells)
    cells, sums = map(np.concatenate, zip(*histograms, strict=True))
    order = np.argsort(cells, kind="stable")
    cells = cells.take(order)
    runs = run_starts(cells)
    repeats = np.flatnonzero(cells[1:] == cells[:-1])
    totals = sums.take(order.take(runs))
    np.add.at(
        totals, repeats - np.arange(len(repeats)), sums.take(order.take(repeats + 1))
    )
    return cells.take(runs), totals


def _build_histogram(
    partials: Sequence[tuple[np.ndarray, np.ndarray]], n_cells: int
) -> Histogram:
    """Aggregate partial sums by cell. Cells are below ``n_cells`` and may repeat or be unsorted."""
    table = np.zeros(n_cells, complex)
    for cells, sums in partials:
        np.add.at(table, cells.astype(np.intp, copy=False), sums)
    nonempty = np.flatnonzero(table.imag > 0)
    return nonempty.astype(partials[0][0].dtype, copy=False), table.take(nonempty)


def remainder(whole: Histogram, part: Histogram) -> Histogram:
    """Subtract the histogram ``part`` from ``whole``, dropping cells that become empty."""
    cells, sums = whole[0], whole[1].copy()
    cell_to_index = np.empty(cells[-1] + 1, np.int32)
    cell_to_index[cells.astype(np.intp)] = np.arange(len(cells), dtype=np.int32)
    np.add.at(sums, cell_to_index.take(part[0]).astype(np.intp), -part[1])
    nonempty = np.flatnonzero(sums.imag > 0)
    return cells.take(nonempty), sums.take(nonempty)


def part_off_scarce(
    histogram: Histogram, bins: Bins, min_rows: int
) -> tuple[Histogram, Histogram]:
    """Split a histogram into frequent features and those in fewer than ``min_rows`` rows."""
    cells, sums = histogram
    runs = np.append(run_starts(bins.owners.take(cells[:-1])), len(cells) - 1)
    is_rare = np.add.reduceat(sums.imag, runs) < min_rows
    is_rare[-1] = False
    is_rare = np.repeat(is_rare, np.diff(runs, append=len(cells)))
    frequent = np.flatnonzero(~is_rare)
    rare = np.flatnonzero(is_rare)
    return (cells.take(frequent), sums.take(frequent)), (
        cells.take(rare),
        sums.take(rare),
    )


def feature_bitmask(histogram: Histogram, bins: Bins) -> np.ndarray:
    """Return a packed bitmask of the features that have at least one cell in the histogram."""
    is_present = np.zeros(len(bins.zero), bool)
    is_present[bins.owners.take(histogram[0][:-1])] = True
    return np.packbits(is_present)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)
