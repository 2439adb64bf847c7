"""Compare sparse gradient boosting with Spark ML. All test data is synthetic."""

import gc
from dataclasses import replace

import numpy as np
import pytest

from shelfprice.models import binning, sparse_boosting, trees
from shelfprice.models.blocks import Joined, Levels, Numbers
from shelfprice.models.examples import TrainingData
from shelfprice.models.fitting import Predictor, TrainingSpec, boosting_rounds
from shelfprice.models.persistence import load_model, publish_model
from shelfprice.models.sparse_boosting import SparseBoostedModel
from shelfprice.models.trees import BoostedModel, BoostedTrees
from shelfprice.session import materialize
from shelfprice.sources.location import Location
from shelfprice.sources.tables import create_small_table

SCHEMA = (
    "id int, inputs struct<columns: array<int>, values: array<double>>, label double"
)


@pytest.fixture(scope="module")
def examples(spark):
    """Return training data with positive and negative features, from fully dense to all zero."""
    rng = np.random.default_rng(5)
    densities = [1, 1, 0.5, 0.25, 0.2, 0.1, 0]
    matrix = rng.normal(size=(900, 7)) * (rng.random((900, 7)) < densities)
    matrix[:, 4] = matrix[:, 4] != 0
    labels = matrix @ [1, 0, -1, 3, 2, 4, 0] + rng.normal(0, 2, 900)
    rows = [
        (
            i,
            {"columns": np.flatnonzero(row).tolist(), "values": row[row != 0].tolist()},
            label,
        )
        for i, (row, label) in enumerate(zip(matrix, labels.tolist(), strict=True))
    ]
    df = materialize(create_small_table(spark, rows, SCHEMA).repartition(3, "id"))
    return TrainingData(7, df.where("id < 700"), df.where("id >= 700"))


def collect_scores(model, df):
    return [
        row.score for row in model.score(df, "inputs", "score").orderBy("id").collect()
    ]


@pytest.mark.parametrize("ending", [{}, {"stop_early": True}, {"patience": 3}])
def test_sparse_boosting_matches_spark_ml(examples, monkeypatch, ending):
    learner = BoostedTrees(
        12, rate=0.7, depth=3, row_share=1, feature_share=1, **ending
    )
    dense = learner.fit(examples)
    monkeypatch.setattr("shelfprice.models.trees.DENSE_CELLS", 0)
    monkeypatch.setattr("shelfprice.models.sparse_boosting._ROUNDS_PER_LINEAGE", 10)
    sparse = learner.fit(examples)
    assert (type(dense), type(sparse)) == (BoostedModel, SparseBoostedModel)
    assert sparse.rounds == dense.rounds and (sparse.rounds < 12) == bool(ending)
    val_df = examples.validation
    assert collect_scores(sparse, val_df) == pytest.approx(
        collect_scores(dense, val_df), abs=1e-8
    )
    assert sparse.importances() == pytest.approx(dense.importances())
    assert sparse.learning_curve(val_df) == pytest.approx(dense.learning_curve(val_df))


def test_model_depends_on_seed_but_not_on_partitioning_or_merge_strategy(
    examples, monkeypatch
):
    monkeypatch.setattr("shelfprice.models.trees.DENSE_CELLS", 0)
    baseline = BoostedTrees(2, depth=3).fit(examples)
    monkeypatch.setattr("shelfprice.models.sparse_boosting.COLLECTED_CELLS", 0)
    monkeypatch.setattr("shelfprice.models.sparse_boosting._FEWEST_TASK_ENTRIES", 1)
    assert BoostedTrees(2, depth=3).fit(examples) == baseline
    assert BoostedTrees(2, depth=3, seed=1).fit(examples) != baseline


def test_high_cardinality_model_stays_sparse_and_round_trips(spark, tmp_path):
    df = spark.range(12_000).selectExpr(
        "id AS sample_id",
        "string(id div 2) AS brand",
        "if(id div 2 = 77, 9D, 1D) AS label",
    )
    learner = BoostedTrees(2, min_leaf=1, row_share=1, feature_share=1)
    fitted = TrainingSpec(Levels(["brand"]), {"score": learner}).fit(df)
    assert isinstance(fitted.models["score"], SparseBoostedModel)
    assert boosting_rounds([fitted]) == {"score": [2]}
    publish_model(fitted, Location(spark, str(tmp_path)))
    scored = load_model(Location(spark, str(tmp_path)), Predictor).score(df).toPandas()
    assert np.allclose(scored.score, scored.label)


def test_worker_gc_skips_frozen_objects_and_collects_new_cycles(spark):
    def measure_gc(_):
        sparse_boosting._freeze_gc_objects()
        n_tracked, cycle = len(gc.get_objects()), []
        cycle.append(cycle)
        del cycle
        return n_tracked, gc.collect()

    ((n_tracked, n_freed),) = (
        spark.sparkContext.parallelize([0], 1).map(measure_gc).collect()
    )
    assert n_tracked <= sparse_boosting._GC_FREEZE_THRESHOLD and n_freed > 0


def spy_on_cached_rows(monkeypatch, method_name):
    """Spy on a `_ResidualCache` method and return a list that records each call's instance."""
    calls = []
    original = getattr(sparse_boosting._ResidualCache, method_name)

    def spy(cache, *args):
        calls.append(cache)
        return original(cache, *args)

    monkeypatch.setattr(sparse_boosting._ResidualCache, method_name, spy)
    return calls


def test_root_split_forecast_saves_passes_without_changing_trees(examples, monkeypatch):
    monkeypatch.setattr("shelfprice.models.trees.DENSE_CELLS", 0)
    learner = BoostedTrees(6, depth=2, row_share=1)
    passes = spy_on_cached_rows(monkeypatch, "histograms")
    model = learner.fit(examples)
    passes_with_forecast = len(passes)
    monkeypatch.setattr(sparse_boosting, "_forecast", lambda root, outputs: None)
    assert learner.fit(examples) == model
    assert passes_with_forecast < len(passes) - passes_with_forecast == 12


def test_validation_is_deferred_until_early_stopping_can_trigger(examples, monkeypatch):
    monkeypatch.setattr("shelfprice.models.trees.DENSE_CELLS", 0)
    monkeypatch.setattr(sparse_boosting, "_ROUNDS_PER_LINEAGE", 10)
    updates = spy_on_cached_rows(monkeypatch, "update")
    model, errors = BoostedTrees(15, depth=1, patience=20).grow_until_stale(examples)
    assert updates.count(updates[-1]) == 2
    assert errors == pytest.approx(model.learning_curve(examples.validation))


@pytest.mark.parametrize(
    ("bins", "count", "n_groups"), [(32, 2, 2), (32, 1, 4), (4, 3, 4)]
)
def test_paired_feature_aggregation_matches_per_feature_sums(bins, count, n_groups):
    rng = np.random.default_rng(7)
    binned_features = rng.integers(bins, size=(5, 20_000), dtype=np.uint8)
    groups = np.minimum(rng.integers(n_groups, size=20_000, dtype=np.uint8), count)
    values = rng.integers(-99, 99, 20_000) / 8
    expected = np.zeros((count + 1, 6, bins), complex)
    for feature_idx, bin_ids in enumerate([*binned_features, 0]):
        np.add.at(expected, (groups, feature_idx, bin_ids), values + 1j)
    actual = binning._sum_by_bin(binned_features, bins, groups, count, values)
    assert np.array_equal(actual, expected[:count])


def test_features_too_rare_to_split_are_pruned_on_executors(examples, monkeypatch):
    monkeypatch.setattr("shelfprice.models.trees.DENSE_CELLS", 0)
    learner = BoostedTrees(2, depth=5, row_share=1, feature_share=1)
    histogram_sizes = []

    def spy_remainder(parent, child):
        histogram_sizes.append(len(child[0]))
        return binning.remainder(parent, child)

    def keep_all_features(histogram, bins, rows):
        return binning.part_off_scarce(histogram, bins, 0)

    monkeypatch.setattr(sparse_boosting, "remainder", spy_remainder)
    model = learner.fit(examples)
    size_with_pruning = sum(histogram_sizes)
    monkeypatch.setattr(sparse_boosting, "part_off_scarce", keep_all_features)
    assert learner.fit(examples) == model
    assert size_with_pruning < sum(histogram_sizes) - size_with_pruning


def make_random_block(n_rows, seed):
    """Return random global bin indices (six features, four bins each) as a matrix and a block."""
    rng = np.random.default_rng(seed)
    offsets = np.arange(0, 25, 4, dtype=np.int32)
    zero_cells = offsets[:-1] + np.int32([0, 2, 0, 1, 3, 0])
    bins = binning.Bins(
        np.arange(24) // 4, np.zeros(24), offsets, zero_cells, np.arange(6) < 2
    )
    random_cells = offsets[:-1] + rng.integers(4, size=(n_rows, 6), dtype=np.int32)
    cells = np.where(rng.random((n_rows, 6)) < 0.4, random_cells, zero_cells)
    return cells, binning.build_binned_rows(bins, np.full(n_rows, 6), cells.ravel())


def test_leaf_assignment_handles_splits_on_either_side_of_zero():
    cells, block = make_random_block(500, 1)
    splits, expected = [], np.zeros(500, int)
    for cell in np.random.default_rng(2).permutation(24).tolist():
        assert np.array_equal(block.leaves(splits), expected)
        if cell % 4 < 3:
            splits.append((len(splits) // 2, cell // 4, cell, 0.0))
            expected[(expected == splits[-1][0]) & (cells[:, cell // 4] > cell)] = len(
                splits
            )


def test_merging_blocks_within_a_partition_does_not_change_model(examples, monkeypatch):
    monkeypatch.setattr("shelfprice.models.trees.DENSE_CELLS", 0)
    bins = binning.find_bins(examples.rows, 700, examples.width, 32, 1)
    assert sparse_boosting._build_binned_blocks(examples.rows, bins, 1).count() == 1
    model = BoostedTrees(2, depth=3).fit(examples)
    monkeypatch.setattr(sparse_boosting, "_JOINED_ROWS", 0)
    assert sparse_boosting._build_binned_blocks(examples.rows, bins, 1).count() == 3
    assert BoostedTrees(2, depth=3).fit(examples) == model


@pytest.mark.parametrize(("count", "n_groups"), [(1, 1), (1, 3), (3, 3), (3, 5)])
@pytest.mark.parametrize("may_sort", [False, True])
def test_dense_histograms_do_not_require_sorting(
    monkeypatch, count, n_groups, may_sort
):
    rng = np.random.default_rng(3)
    partials = []
    expected = np.zeros((count + 1, 25), complex)
    blocks = [make_random_block(n_rows, n_rows) for n_rows in (200, 900)]
    if may_sort:
        monkeypatch.setattr(binning, "_TABLE_PLACES", 0)
    else:
        monkeypatch.delattr(np, "argsort")
    for cells, block in blocks:
        groups = np.minimum(
            rng.integers(n_groups, size=len(cells), dtype=np.uint8), count
        )
        values = rng.integers(-99, 99, len(cells)) / 8
        for column in [*cells.T, 24]:
            np.add.at(expected, (groups, column), values + 1j)
        expected[:, block.zero] = 0
        partials += block.histograms(groups, count, values)
    cells, sums = binning.merge_histograms(partials)
    assert np.array_equal(cells, np.flatnonzero(expected[:count]))
    assert np.array_equal(sums, expected.take(cells))


def test_concurrent_folds_share_available_cores(spark, monkeypatch):
    monkeypatch.setattr("shelfprice.models.trees.DENSE_CELLS", 0)
    monkeypatch.setattr("shelfprice.models.fitting.training_tasks", lambda n_rows: 3)
    monkeypatch.setattr(sparse_boosting, "_FEWEST_TASK_ENTRIES", 1)
    df = spark.range(300).selectExpr(
        "id AS sample_id", "id % 3 AS fold", "id / 9 AS label"
    )
    spec = TrainingSpec(Numbers(["sample_id"]), {"score": BoostedTrees(1, depth=1)})
    passes = spy_on_cached_rows(monkeypatch, "histograms")
    spec.fit(df)
    spec.fit_folds(df, 3)
    assert [cache.blocks.getNumPartitions() for cache in passes] == [3, 2, 2, 2]


def test_large_input_skips_per_feature_counts(examples, monkeypatch):
    monkeypatch.setattr("shelfprice.models.trees.DENSE_CELLS", 700 * 6)
    assert isinstance(BoostedTrees(1, depth=1).fit(examples), BoostedModel)
    monkeypatch.setattr("shelfprice.models.trees.DENSE_CELLS", 700 * 2)
    monkeypatch.delattr("shelfprice.models.trees.Splittable.find")
    assert isinstance(BoostedTrees(1, depth=1).fit(examples), SparseBoostedModel)


@pytest.fixture(scope="module")
def products(spark):
    return spark.range(600).selectExpr(
        "id AS sample_id",
        "id % 2 AS fold",
        "string(id % 7) AS brand",
        "id / 300 + id % 7 / 4 + 2 * sin(id * id) AS label",
    )


def test_boosters_in_a_training_spec_share_histogram_passes(products, monkeypatch):
    monkeypatch.setattr(trees, "DENSE_CELLS", 0)
    learners = {
        "one": BoostedTrees(2, depth=2),
        "two": BoostedTrees(2, depth=3, seed=1),
    }
    passes = spy_on_cached_rows(monkeypatch, "histograms")
    TrainingSpec(Joined([Numbers(["sample_id"]), Levels(["brand"])]), learners).fit(
        products
    )
    assert len(passes) == 2 * 3


def test_jointly_trained_boosters_match_individual_fits(examples, monkeypatch):
    monkeypatch.setattr(trees, "DENSE_CELLS", 0)
    monkeypatch.setattr(binning, "QUANTILE_ROWS", 200)
    boosters = [
        BoostedTrees(7, rate=0.9, depth=2, bins=4, stop_early=True),
        BoostedTrees(2, depth=5, min_leaf=5, bins=8, seed=1),
        BoostedTrees(6, rate=0.5, depth=2, row_share=1, bins=8, patience=4, seed=2),
    ]
    individual_fits = [booster.fit(examples) for booster in boosters]
    assert trees.fit_boosters(boosters, examples) == individual_fits
    monkeypatch.setattr(binning, "_TASK_TABLE_CELLS", 0)
    monkeypatch.setattr(sparse_boosting, "COLLECTED_CELLS", 0)
    monkeypatch.setattr(sparse_boosting, "_SPLITS_PER_UPDATE", 8)
    monkeypatch.setattr(sparse_boosting, "_ROUNDS_PER_LINEAGE", 3)
    assert trees.fit_boosters(boosters, examples) == individual_fits


def test_concurrent_final_fit_uses_max_rounds_across_folds(products, monkeypatch):
    monkeypatch.setattr(trees, "DENSE_CELLS", 0)
    learner = BoostedTrees(10, rate=0.9, depth=2, stop_early=True)
    features = Numbers(["sample_id"])
    learners = {
        "one": learner,
        "two": replace(learner, trees=3, depth=1, stop_early=False),
    }
    fold_models, final_model = TrainingSpec(features, learners).fit_folds_and_longest(
        products, 2
    )
    max_rounds = {
        name: max(rounds) for name, rounds in boosting_rounds(fold_models).items()
    }
    assert max_rounds["one"] < 5 and max_rounds["two"] == 3
    final_learners = {
        name: replace(learners[name], trees=n) for name, n in max_rounds.items()
    }
    assert final_model == TrainingSpec(features, final_learners).fit(products)


def test_fold_failure_aborts_pending_final_fit(products):
    spec = TrainingSpec(Numbers(["sample_id"]), {"score": BoostedTrees(1, depth=1)})
    with pytest.raises(ValueError, match="cannot train"):
        spec.fit_folds_and_longest(products.where("fold = 0"), 1)


def test_indicator_features_skip_threshold_search(examples, monkeypatch):
    calls, original = [], binning._thresholds
    monkeypatch.setattr(
        binning, "_thresholds", lambda *args: calls.append(args) or original(*args)
    )
    bins = binning.find_bins(examples.rows, 700, examples.width, 32, 1)
    assert len(calls) == 5
    assert bins.limits[np.isin(bins.owners, [4, 6])].tolist() == [
        0.5,
        np.inf,
        0,
        np.inf,
    ]
    assert np.array_equal(bins.zero[[4, 6]], bins.first[[4, 6]])


@pytest.mark.parametrize("n_groups", [3, 40])
def test_row_major_layout_produces_same_histograms(monkeypatch, n_groups):
    monkeypatch.setattr(binning, "_STEP_ENTRIES", 2)
    rng, (_, block) = np.random.default_rng(4), make_random_block(300, 4)
    groups = np.minimum(rng.integers(n_groups, size=300, dtype=np.uint8), 3)
    values = rng.integers(-99, 99, 300) / 8
    feature_ids = np.append(np.arange(24) // 4, -2)
    feature_ids[block.zero] = -1
    feature_masks = list(np.packbits(rng.random((3, 6)) < 0.7, axis=1))
    baseline, row_major = (
        binning.GroupHistograms(np.arange(25), feature_ids, 3, feature_masks)
        for _ in range(2)
    )
    baseline.add(block, groups, values)
    row_major.add(block.listed_by_row(), groups, values)
    assert baseline.table is None and row_major.table is not None
    np.testing.assert_equal(list(row_major.histograms()), list(baseline.histograms()))
