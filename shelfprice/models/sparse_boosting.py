"""Histogram-based gradient boosting for sparse data too large to densify, as Spark ML would.

Rows are binned once and cached. Each tree level is one aggregation: tasks sum the residuals by node
and cell (one bin of one feature), and send only those histograms. They scan only non-zero entries,
and only the smaller child of each split, since its sibling follows by histogram subtraction. A
feature present in too few of a node's rows to fill a leaf is not sent or searched below that node.

Without row subsampling, a tree's root split can usually be predicted from the previous tree's
histograms. The root is then aggregated as the two children of that speculative split, which saves
the next aggregation if the exact root histogram confirms it. The trees are identical either way.

Boosters trained on the same rows share one cache and every aggregation. Rows are then binned by the
union of their bin edges and the histograms merged back into each booster's own bins, so each grows
the same trees as it would if trained alone.
"""

import gc
import math
import pickle
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, monotonically_increasing_id

from shelfprice.functions.matrices import SparseRows
from shelfprice.models.binning import (
    BinnedRows,
    Bins,
    GroupHistograms,
    Histogram,
    merge_histograms,
    build_binned_rows,
    feature_bitmask,
    find_bins,
    concat_binned_rows,
    merge_bins,
    move_rows,
    part_off_scarce,
    remainder,
    run_starts,
)
from shelfprice.models.examples import TrainingData
from shelfprice.operators.array_sums import sum_over_batches
from shelfprice.session import materialize

if TYPE_CHECKING:
    from shelfprice.models.trees import BoostedTrees

# Without a minimum gain, rounding noise would split nodes whose rows all have the same label.
MIN_SPLIT_GAIN = 1e-12

# Above this many cells, per-task histograms are merged by a shuffle before they are collected.
COLLECTED_CELLS = 1 << 22

_BLOCK_ROWS, _BLOCK_ENTRIES = 50_000, 1 << 22
_FEWEST_TASK_ENTRIES = 1 << 22
_MOST_TASK_ENTRIES = 1 << 27

# Limits for a coalesced block: the rows a uint16 can index, and the size of its dense bin matrix.
_JOINED_ROWS = (1 << 16) - 1
_JOINED_BINS = 1 << 25

# Number of boosting rounds between updates of the cached residuals.
_ROUNDS_PER_UPDATE = 5

# Every level re-applies the pending trees, so update early once they have this many splits.
_SPLITS_PER_UPDATE = 256

# Recompute the residuals from the labels after this many rounds to keep the RDD lineage short.
_ROUNDS_PER_LINEAGE = 50

_GC_FREEZE_THRESHOLD = 20_000

SplitPredicate = Callable[[int, float], np.ndarray]
EarlyStopFn = Callable[[list[float]], int | None]


class Tree(NamedTuple):
    """A regression tree, stored as an ordered list of splits and its leaf values.

    Split ``i`` is (leaf, feature, threshold, gain). It moves the rows of that leaf whose value
    exceeds the threshold to leaf ``i + 1``.
    """

    splits: list[tuple[int, int, float, float]]
    values: list[float]


class _TreeLevel(NamedTuple):
    """A request for the histograms of ``leaves`` after applying ``splits``.

    Below the root, ``sizes`` holds their row counts and ``parents`` their parents' histograms.
    """

    splits: list[tuple[int, int, float, float]]
    leaves: list[int]
    sizes: Sequence[float] = ()
    parents: Sequence[Histogram] = ()


@dataclass(frozen=True)
class SparseBoostedModel:
    width: int
    trees: Sequence[Tree]

    @property
    def rounds(self) -> int:
        return len(self.trees)

    def score(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        predict_per_tree = self._outputs(df)
        predict_udf = arrow_udf(
            lambda batch: pa.array(sum(predict_per_tree(batch))), "double"
        )
        return df.withColumn(output_col, predict_udf(input_col))

    def importances(self) -> list[float]:
        """Return each feature's fraction of the total split gain, or zeros without any splits."""
        gains = np.zeros(self.width)
        for splits, _ in self.trees:
            for _, feature, _, gain in splits:
                gains[feature] += gain
        return (gains / (gains.sum() or 1)).tolist()

    def learning_curve(self, df: DataFrame) -> list[float]:
        """Compute the RMSE on ``df`` after each boosting round, in a single pass."""
        predict_per_tree = self._outputs(df)

        def compute_batch_errors(batch: pa.RecordBatch) -> np.ndarray:
            _, errors = _compute_residuals(
                batch["label"].to_numpy(), predict_per_tree(batch["inputs"])
            )
            return np.array([len(batch), *errors])

        sums = sum_over_batches(
            df.select("inputs", "label"), compute_batch_errors, (self.rounds + 1,)
        )
        return np.sqrt(sums[1:] / sums[0]).tolist()

    def after(self, n_rounds: int) -> "SparseBoostedModel":
        return SparseBoostedModel(self.width, self.trees[:n_rounds])

    def _outputs(self, df: DataFrame) -> Callable[[pa.Array], Iterator[np.ndarray]]:
        """Build an executor-side function that yields each tree's predictions for a batch."""
        width = self.width
        trees_bc = df.sparkSession.sparkContext.broadcast(
            [tuple(tree) for tree in self.trees]
        )

        def predict_per_tree(batch: pa.Array) -> Iterator[np.ndarray]:
            by_feature = SparseRows.from_structs(batch).transposed(width)
            indptr = by_feature.bounds()

            @lru_cache(512)
            def get_column(feature: int) -> np.ndarray:
                values = np.zeros(len(batch))
                span = slice(*indptr[feature : feature + 2])
                values[by_feature.columns[span]] = by_feature.values[span]
                return values

            return _predict_trees(
                trees_bc.value,
                lambda feature, threshold: get_column(feature) > threshold,
                len(batch),
            )

        return predict_per_tree


def train_booster(
    data: TrainingData, params: "BoostedTrees", early_stop: EarlyStopFn | None
) -> tuple[SparseBoostedModel, list[float]]:
    """Train up to the configured number of trees, or until ``early_stop`` triggers.

    ``early_stop`` receives the per-round validation errors, which are then also returned. Training
    may run a few rounds past the stopping point.
    """
    return train_boosters_jointly(data, [(params, early_stop)])[0]


def train_boosters_jointly(
    data: TrainingData,
    configs: Sequence[tuple["BoostedTrees", EarlyStopFn | None]],
    round_limits: Future[list[int]] | None = None,
) -> list[tuple[SparseBoostedModel, list[float]]]:
    """Like ``train_booster`` for each (params, early_stop) pair, sharing passes over the data.

    Lower ``round_limits`` take effect once the future resolves; a model may exceed them by then.
    """
    aggs = (count("*"), F.sum(F.size("inputs.columns") + 1), F.max(F.abs("label")))
    n_rows, n_entries, max_abs_label = data.rows.agg(*aggs).first()
    get_bins = lru_cache(lambda *args: find_bins(data.rows, n_rows, data.width, *args))
    booster_bins = [get_bins(params.bins, params.seed) for params, _ in configs]
    bins, end_cells = merge_bins(booster_bins)
    boosters = [
        _BoosterState(i, *config, booster_bins[i], end_cells[i])
        for i, config in enumerate(configs)
    ]
    sc = data.rows.sparkSession.sparkContext
    cell_maps = sc.broadcast([booster.cell_map() for booster in boosters])
    n_cores = sc.defaultParallelism
    # Each task sends full histograms, so concurrent fits divide the cores between them. They
    # oversubscribe by 50%, since a fit runs no tasks while the driver chooses its splits.
    n_cores = min(n_cores, math.ceil(1.5 * n_cores / data.fits_at_once))
    n_tasks = max(
        2,
        min(n_cores, n_entries // _FEWEST_TASK_ENTRIES),
        n_entries // _MOST_TASK_ENTRIES,
    )
    # Quantization step: its multiples sum exactly, so the trees do not depend on task order.
    unit = 2.0 ** (math.frexp(max_abs_label * n_entries)[1] - 51)

    # Also storing the entries by row makes each pass read more, which pays off for shared passes.
    labelled_rdd = _build_binned_blocks(
        data.rows, bins, n_tasks, by_row=len(boosters) > 1
    )
    train_cache = _ResidualCache(labelled_rdd)
    validation_cache = None
    if any(booster.stop for booster in boosters):
        validation_cache = _ResidualCache(
            _build_binned_blocks(data.validation, bins, n_tasks)
        )

    def estimate_output_cells(booster: _BoosterState, level: _TreeLevel) -> float:
        max_cells = [len(cells) for cells, _ in level.parents]
        max_cells = np.multiply(
            max_cells or [len(booster.bins.limits) * len(level.leaves)], n_tasks
        )
        return np.minimum(
            np.multiply(level.sizes or [n_rows], n_entries / n_rows), max_cells
        ).sum()

    def aggregate_histograms(
        levels: dict[_BoosterState, _TreeLevel],
    ) -> dict[_BoosterState, list[Histogram]]:
        collected = {
            booster.number: [[] for _ in level.leaves]
            for booster, level in levels.items()
        }
        partials_rdd = train_cache.histograms(levels, cell_maps, unit)
        if sum(map(estimate_output_cells, levels, levels.values())) > COLLECTED_CELLS:
            n_leaves = sum(map(len, collected.values()))
            partials_rdd = partials_rdd.reduceByKey(
                lambda *pair: merge_histograms(pair), min(n_tasks, n_leaves)
            )
        for (booster_id, leaf_index), histogram in partials_rdd.collect():
            collected[booster_id][leaf_index].append(histogram)
        return {
            booster: [
                parts[0] if len(parts) == 1 else merge_histograms(parts)
                for parts in collected[booster.number]
            ]
            for booster in levels
        }

    try:
        while active := [
            booster for booster in boosters if booster.goes_on(round_limits)
        ]:
            for step in range(_ROUNDS_PER_UPDATE):
                unfinished = [
                    booster
                    for booster in active
                    if len(booster.trees) < booster.settings.trees
                ]
                if (
                    not step
                    or train_cache.pending_splits(unfinished) >= _SPLITS_PER_UPDATE
                ):
                    train_cache.update(unfinished)
                _run_boosting_round(unfinished, aggregate_histograms)
            if any(booster.could_stop() for booster in active):
                monitored = [booster for booster in active if booster.stop]
                for booster, errors in zip(
                    monitored, validation_cache.update(monitored), strict=True
                ):
                    booster.errors += errors
    finally:
        for cache in filter(None, (train_cache, validation_cache)):
            cache.blocks.unpersist()
    return [(booster.model(), booster.errors) for booster in boosters]


class _BoosterState:
    """Training state of one booster. Its split thresholds are cell indices into its own ``bins``.

    ``ends`` maps each of those cells to the last cell it covers in the shared, cached binning.
    """

    def __init__(
        self,
        number: int,
        params: "BoostedTrees",
        early_stop: EarlyStopFn | None,
        bins: Bins,
        end_cells: np.ndarray,
    ):
        self.number = number
        self.settings = params
        self.stop = early_stop
        self.bins, self.ends = bins, end_cells
        self.trees = []
        self.errors = []
        self.forecast = None

    def goes_on(self, round_limits: Future[list[int]] | None) -> bool:
        if (
            round_limits
            and round_limits.done()
            and len(self.trees) >= round_limits.result()[self.number]
        ):
            return False
        has_stopped = self.errors and self.stop(self.errors)
        return len(self.trees) < self.settings.trees and not has_stopped

    def could_stop(self) -> bool:
        """Return whether validation is due; it is deferred until training could stop at worst."""
        if not self.stop:
            return False
        worst_case_errors = self.errors + [math.inf] * (
            len(self.trees) - len(self.errors)
        )
        is_first_or_last = not self.errors or len(self.trees) == self.settings.trees
        return is_first_or_last or bool(self.stop(worst_case_errors))

    def cell_map(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``cells`` and ``owners`` arrays for this booster's ``GroupHistograms``."""
        cell_features = np.append(self.bins.owners, -2).astype(np.int32)
        cell_features[self.bins.zero] = -1
        return (
            self.ends.searchsorted(np.arange(self.ends[-1] + 2)).astype(np.int32),
            cell_features,
        )

    def for_tasks(self, splits: Sequence[tuple]) -> list[tuple[int, int, int]]:
        """Convert splits to (leaf, feature, cell) tuples in the shared binning, for executors."""
        return [
            (leaf, feature, self.ends.item(cell)) for leaf, feature, cell, _ in splits
        ]

    def since(self, n_rounds: int) -> list[tuple]:
        """Return the trees added after the first ``n_rounds``, converted for executors."""
        return [
            (self.for_tasks(splits), values) for splits, values in self.trees[n_rounds:]
        ]

    def model(self) -> SparseBoostedModel:
        get_threshold = self.bins.limits.item
        trees = [
            Tree(
                [
                    (leaf, feature, get_threshold(cell), gain)
                    for leaf, feature, cell, gain in splits
                ],
                values,
            )
            for splits, values in self.trees
        ]
        return SparseBoostedModel(len(self.bins.zero), trees)


class _ResidualCache:
    """Cached blocks of binned rows, with each booster's residuals after its first ``rounds`` trees.

    A block is (runs, rows, residuals by booster, latest errors), where a run is the start position
    and length of a range of consecutive rows. Blocks hold only built-in containers and arrays, so
    executors do not need this package. The ``labelled`` blocks hold labels instead of residuals.
    """

    def __init__(self, labelled_rdd: RDD):
        self.labelled = self.blocks = labelled_rdd
        self.rounds = 0
        # Pickle once: doing so for every level would cost as much as aggregating a small level.
        self.sum_code = cloudpickle.dumps(_compute_partition_histograms)
        # Broadcast this, or every job would resend it for each update in its lineage.
        self.update_code = labelled_rdd.context.broadcast(
            cloudpickle.dumps(_update_partition_residuals)
        )

    def pending_splits(self, boosters: Sequence[_BoosterState]) -> int:
        return sum(
            len(tree.splits)
            for booster in boosters
            for tree in booster.trees[self.rounds :]
        )

    def update(self, boosters: Sequence[_BoosterState]) -> list[list[float]]:
        """Subtract the new trees' predictions from the residuals and return the RMSE after each.

        The residuals of any other boosters are dropped.
        """
        prev_rdd = self.blocks
        n_rounds = max(len(booster.trees) for booster in boosters)
        reset_lineage = (
            n_rounds // _ROUNDS_PER_LINEAGE > self.rounds // _ROUNDS_PER_LINEAGE
        )
        source_rdd, n_applied = (
            (self.labelled, 0) if reset_lineage else (prev_rdd, self.rounds)
        )
        pending = {booster.number: booster.since(n_applied) for booster in boosters}
        func_bc = self.update_code
        pending_bc = prev_rdd.context.broadcast(pending)
        updated_rdd = source_rdd.mapPartitions(
            lambda blocks: pickle.loads(func_bc.value)(blocks, pending_bc.value)
        )
        self.blocks = updated_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        block_stats = self.blocks.map(lambda block: block[3]).collect()
        n_rows, *squared_errors = map(math.fsum, zip(*block_stats, strict=True))
        prev_rdd.unpersist()
        errors = (math.sqrt(sse / n_rows) for sse in squared_errors)
        n_reported, self.rounds = self.rounds - n_applied, n_rounds
        return [
            [next(errors) for _ in trees][n_reported:] for trees in pending.values()
        ]

    def histograms(
        self, levels: dict[_BoosterState, _TreeLevel], cell_maps: Broadcast, unit: float
    ) -> RDD:
        """Return per-partition histograms for ``levels``, keyed by (booster number, leaf index)."""
        pickled_func, requests = self.sum_code, {}
        for booster, level in levels.items():
            requests[booster.number] = (
                booster.since(self.rounds),
                booster.for_tasks(level.splits),
                level.leaves,
                [feature_bitmask(parent, booster.bins) for parent in level.parents]
                or None,
                booster.settings.row_share,
                [booster.settings.seed % 2**64, len(booster.trees)],
            )
        return self.blocks.mapPartitions(
            lambda blocks: pickle.loads(pickled_func)(
                blocks, requests, cell_maps.value, unit
            )
        )


def _update_partition_residuals(
    blocks: Iterable[tuple], pending: dict[int, list[tuple]]
) -> Iterator[tuple]:
    """Apply each booster's ``pending`` trees; record the row count and squared error after each."""
    for runs, fields, prev_residuals, _ in blocks:
        rows = BinnedRows(*fields)
        residuals, stats = {}, [rows.common.shape[1]]
        for booster_id, trees in pending.items():
            targets = (
                prev_residuals[booster_id]
                if isinstance(prev_residuals, dict)
                else prev_residuals
            )
            residuals[booster_id], errors = _compute_residuals(
                targets, _predict_trees_binned(trees, rows)
            )
            stats += errors
        yield runs, fields, residuals, stats


def _compute_partition_histograms(
    blocks: Iterable[tuple],
    requests: dict[int, tuple],
    cell_maps: list[tuple],
    unit: float,
) -> Iterator[tuple[tuple[int, int], Histogram]]:
    """Build residual histograms of each booster's sampled rows, with its pending trees applied."""
    _freeze_gc_objects()
    accumulators = {
        booster_id: GroupHistograms(*cell_maps[booster_id], len(leaves), feature_masks)
        for booster_id, (_, _, leaves, feature_masks, _, _) in requests.items()
    }
    for runs, fields, residuals, _ in blocks:
        rows = BinnedRows(*fields)
        for booster_id, (
            pending,
            splits,
            leaves,
            _,
            sample_rate,
            seed,
        ) in requests.items():
            n_leaves = len(leaves)
            leaf_to_group = np.full(
                len(splits) + 1, n_leaves, np.min_scalar_type(n_leaves)
            )
            leaf_to_group[leaves] = range(n_leaves)
            groups = leaf_to_group.take(rows.leaves(splits))
            if sample_rate < 1:
                draws = [
                    np.random.Generator(np.random.PCG64(seed).advance(position)).random(
                        length
                    )
                    for position, length in runs
                ]
                is_excluded = np.concatenate([draw >= sample_rate for draw in draws])
                groups = np.maximum(groups, is_excluded * groups.dtype.type(n_leaves))
            values = residuals[booster_id] - sum(_predict_trees_binned(pending, rows))
            accumulators[booster_id].add(rows, groups, np.rint(values / unit) * unit)
    for booster_id, acc in accumulators.items():
        for leaf_index, histogram in enumerate(acc.histograms()):
            yield (booster_id, leaf_index), histogram


def _freeze_gc_objects() -> None:
    """Exclude the objects a Python worker has loaded so far from garbage collection.

    Workers run the GC after every task, and traversing all pandas and Arrow objects takes longer
    than a tree level. ``gc.get_objects`` omits frozen objects, so this fires about once per worker.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _build_binned_blocks(
    df: DataFrame, bins: Bins, n_tasks: int, by_row: bool = False
) -> RDD:
    bins_bc = df.sparkSession.sparkContext.broadcast(tuple(bins))

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_bins, buffer = Bins(*bins_bc.value), []

        def flush_block() -> pa.RecordBatch:
            positions, labels, lengths, cells = map(
                np.concatenate, zip(*buffer, strict=True)
            )
            runs = [(int(positions[0]), len(positions))]
            fields = (
                runs,
                tuple(build_binned_rows(local_bins, lengths, cells)),
                labels,
                [],
            )
            buffer.clear()
            return pa.record_batch({"block": [pickle.dumps(fields)]})

        for batch in batches:
            features = SparseRows.from_structs(batch["inputs"])
            positions, labels = (
                batch[name].to_numpy().copy() for name in ("position", "label")
            )
            buffer.append(
                (
                    positions,
                    labels,
                    np.diff(features.bounds()),
                    local_bins.cells_of(features),
                )
            )
            n_rows, n_entries = (
                sum(len(chunk[i]) for chunk in buffer) for i in (0, -1)
            )
            if n_rows >= _BLOCK_ROWS or n_entries >= _BLOCK_ENTRIES:
                yield flush_block()
        if buffer:
            yield flush_block()

    position = monotonically_increasing_id().alias("position")
    indexed_df = df.select("inputs", col("label").cast("double"), position)
    blocks_df = materialize(indexed_df.mapInArrow(bin_partition, "block binary"))
    blocks_rdd = blocks_df.coalesce(n_tasks).rdd.map(
        lambda row: pickle.loads(row.block)
    )
    return blocks_rdd.mapPartitions(lambda blocks: _coalesce_blocks(blocks, by_row))


def _coalesce_blocks(blocks: Iterable[tuple], by_row: bool) -> Iterator[tuple]:
    """Merge consecutive blocks into fewer, larger ones.

    Binning needs small blocks, but every block produces its own histograms to merge.
    """
    buffer, buffer_size = [], np.zeros(3, np.int64)

    def merge_buffer() -> tuple:
        runs, block_fields, labels, _ = zip(*buffer, strict=True)
        rows = concat_binned_rows([BinnedRows(*fields) for fields in block_fields])
        rows = rows.listed_by_row() if by_row else rows
        return list(chain(*runs)), tuple(rows), np.concatenate(labels), []

    for block in blocks:
        rows = BinnedRows(*block[1])
        size = (rows.common.shape[1], rows.common.size, len(rows.members))
        if (
            buffer
            and (
                buffer_size + size > (_JOINED_ROWS, _JOINED_BINS, _BLOCK_ENTRIES)
            ).any()
        ):
            yield merge_buffer()
            buffer, buffer_size = [], np.zeros(3, np.int64)
        buffer.append(block)
        buffer_size += size
    if buffer:
        yield merge_buffer()


def _run_boosting_round(
    boosters: Sequence[_BoosterState], aggregate_fn: Callable[[dict], dict]
) -> None:
    """Add one tree to each booster, with a single shared ``aggregate_fn`` call per level."""
    builders, histograms = {
        booster: _grow_tree(booster) for booster in boosters
    }, dict.fromkeys(boosters)
    while levels := {
        booster: level
        for booster in histograms
        if (level := builders[booster].send(histograms[booster]))
    }:
        histograms = aggregate_fn(levels)


def _grow_tree(
    booster: _BoosterState,
) -> Generator[_TreeLevel | None, list[Histogram] | None, None]:
    """Grow the booster's next tree and, unless rows are subsampled, forecast the next root histogram.

    Yields each level whose histograms the caller must send back, then None when the tree is done.
    """
    bins = booster.bins
    params = booster.settings
    forecast = booster.forecast
    tree_index = len(booster.trees)
    # As in Spark ML, the first tree has weight 1, and later gains are based on twice the residual.
    weight, gain_factor = (params.rate, 4) if tree_index else (1, 1)
    feature_masks = _sample_node_features(len(bins.zero), params, tree_index)
    tree = Tree([], [0.0])
    cell_outputs = []
    predicted_cell = None
    root_mask = next(feature_masks)
    if forecast is None:
        (root,) = yield _TreeLevel([], [0])
    else:
        _, predicted_cell, _ = _find_best_split(
            forecast, bins, root_mask, params.min_leaf
        )
        root_children = yield _TreeLevel(
            [(0, int(bins.owners[predicted_cell]), predicted_cell, 0.0)], [0, 1]
        )
        root = merge_histograms(root_children)
    level = [(0, root)]
    feature_masks = chain([root_mask], feature_masks)
    for depth in range(params.depth + 1):
        to_expand = []
        for leaf, (cells, sums) in level:
            if not len(sums):
                continue
            total = complex(sums[-1])
            tree.values[leaf] = weight * total.real / total.imag
            if depth + 1 < params.depth and (depth or predicted_cell is None):
                (cells, sums), pruned = part_off_scarce(
                    (cells, sums), bins, params.min_leaf
                )
                cell_outputs.append((pruned[0], tree.values[leaf] * pruned[1].imag))
            outputs = np.full(len(cells), tree.values[leaf])
            gain, cell, right = _find_best_split(
                (cells, sums), bins, next(feature_masks), params.min_leaf
            )
            if (
                depth == params.depth
                or gain * gain_factor < MIN_SPLIT_GAIN * total.imag
            ):
                cell_outputs.append((cells, outputs * sums.imag))
                continue
            tree.splits.append((leaf, int(bins.owners[cell]), cell, gain * gain_factor))
            left = total - right
            tree.values[leaf] = weight * left.real / left.imag
            tree.values.append(weight * right.real / right.imag)
            small_child, large_child = sorted(
                [(left.imag, leaf), (right.imag, len(tree.splits))]
            )
            if depth + 1 < params.depth and large_child[0] >= 2 * params.min_leaf:
                to_expand.append((*small_child, large_child[1], (cells, sums)))
            else:
                first_cell, end_cell = bins.first[bins.owners[cell] :][:2]
                low, middle, high = cells.searchsorted(
                    np.int32([first_cell, cell + 1, end_cell])
                )
                outputs[low:middle], outputs[middle:high] = (
                    tree.values[leaf],
                    tree.values[-1],
                )
                cell_outputs.append((cells, outputs * sums.imag))
        if not to_expand:
            break
        sizes, small_leaves, large_leaves, parents = zip(*to_expand, strict=True)
        if depth == 0 and cell == predicted_cell:
            histograms = [root_children[small_leaves[0]]]
        else:
            histograms = yield _TreeLevel(
                tree.splits, list(small_leaves), sizes, parents
            )
        siblings = zip(large_leaves, map(remainder, parents, histograms), strict=True)
        level = chain(zip(small_leaves, histograms, strict=True), siblings)
    booster.trees.append(tree)
    booster.forecast = _forecast(root, cell_outputs) if params.row_share == 1 else None
    yield None


def _sample_node_features(
    width: int, params: "BoostedTrees", number: int
) -> Iterator[np.ndarray]:
    """Yield a mask of candidate split features for each successive node of tree ``number``."""
    rng = np.random.default_rng([params.seed % 2**64, number, 1])
    n_sampled = math.ceil(params.feature_share * width)
    while True:
        yield (
            rng.permutation(width) < n_sampled
            if n_sampled < width
            else np.ones(width, bool)
        )


def _forecast(
    root: Histogram, cell_outputs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> Histogram:
    """Subtract a tree's estimated outputs, given as (cells, sums) pairs, from the root histogram."""
    cells, sums = root
    output_totals = np.zeros(cells[-1] + 1)
    for node_cells, node_sums in cell_outputs:
        output_totals[node_cells] += node_sums
    return cells, sums - output_totals[cells]


def _find_best_split(
    histogram: Histogram, bins: Bins, feature_mask: np.ndarray, min_leaf: int
) -> tuple[float, int, complex]:
    """Return the best split's squared-error reduction, last left cell and right child's sum."""
    cells = histogram[0][:-1]
    sums = histogram[1][:-1]
    total = histogram[1][-1]
    if not len(cells) or total.imag < 2 * min_leaf:
        return 0.0, 0, 0j
    # Zeros have no histogram cell, so each cell bounds the side of a split that excludes them.
    features = bins.owners.take(cells)
    prefix_sums = np.cumulative_sum(sums, include_initial=True)
    bounds = np.append(run_starts(features), len(cells))
    side_sums = np.repeat(prefix_sums[bounds[1:]], np.diff(bounds)) - prefix_sums[:-1]
    negative = np.flatnonzero(cells < bins.zero.take(features))
    side_sums[negative] = (
        prefix_sums[negative + 1]
        - prefix_sums[bounds[bounds.searchsorted(negative, "right") - 1]]
    )

    meets_min_leaf = (side_sums.imag >= min_leaf) & (
        side_sums.imag <= total.imag - min_leaf
    )
    candidates = np.flatnonzero(meets_min_leaf & feature_mask.take(features))
    if not len(candidates):
        return 0.0, 0, 0j
    residual_sums = side_sums.real[candidates]
    counts = side_sums.imag[candidates]
    gains = (residual_sums - counts * (total.real / total.imag)) ** 2 / (
        counts * (total.imag - counts)
    )
    best = candidates[gains.argmax()]
    gain = float(gains.max() * total.imag)
    zero_cell = bins.zero[features[best]]
    next_run = bounds.searchsorted(best, "right")
    if cells[best] < zero_cell:
        return gain, int(cells[best]), complex(total - side_sums[best])
    has_zeros = (
        prefix_sums[bounds[next_run]] - prefix_sums[bounds[next_run - 1]]
    ).imag < total.imag
    cell = max(cells[best - 1] if best else -1, zero_cell if has_zeros else -1)
    return gain, int(cell), complex(side_sums[best])


def _assign_leaves(
    splits: Sequence[tuple], goes_right: SplitPredicate, height: int
) -> np.ndarray:
    leaves = np.zeros(height, np.min_scalar_type(len(splits)))
    for new_leaf, (leaf, feature, threshold, _) in enumerate(splits, start=1):
        move_rows(leaves, leaf, new_leaf, goes_right(feature, threshold))
    return leaves


def _predict_trees(
    trees: Sequence[tuple], goes_right: SplitPredicate, height: int
) -> Iterator[np.ndarray]:
    return (
        np.take(values, _assign_leaves(splits, goes_right, height))
        for splits, values in trees
    )


def _predict_trees_binned(
    trees: Sequence[tuple], rows: BinnedRows
) -> Iterator[np.ndarray]:
    return (np.take(values, rows.leaves(splits)) for splits, values in trees)


def _compute_residuals(
    labels: np.ndarray, predictions: Iterable[np.ndarray]
) -> tuple[np.ndarray, list[float]]:
    """Return the residuals after all ``predictions``, and the sum of squared errors after each."""
    errors = []
    for prediction in predictions:
        labels = labels - prediction
        errors.append(float(np.square(labels).sum()))
    return labels, errors
