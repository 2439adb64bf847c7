import math

import pandas as pd
import pytest
from pyspark.sql.functions import desc

from shelfprice.operators import folds
from shelfprice.operators.ranking import with_shuffled_position, with_sorted_position
from shelfprice.plans import prices
from shelfprice.sources.tables import create_small_table
from tests.support import filter_priced_rows, read_pandas


def test_stratified_folds_are_balanced_and_not_ordered_by_id_or_price(spark, small_dir):
    folds_pdf = prices.stratified_folds(spark, small_dir).toPandas()
    catalog = filter_priced_rows(read_pandas(small_dir, "catalog_train")).merge(
        folds_pdf, on="sample_id"
    )
    assert len(catalog) == len(folds_pdf)
    assert (
        catalog.price_bin == pd.qcut(catalog.price, 10, labels=False, duplicates="drop")
    ).all()
    sizes = pd.crosstab(catalog.price_bin, catalog.fold)
    assert list(sizes.columns) == [0, 1, 2, 3, 4]
    assert (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()
    for sort_col in ("sample_id", "price"):
        fold_diffs = (
            catalog.sort_values(["price_bin", sort_col]).fold.diff().dropna() % 5
        )
        assert fold_diffs.value_counts(normalize=True).max() < 0.25


def test_holdout_is_a_fifth_of_each_bin_rounded_up(spark, odd_dir):
    by_bin = (
        prices.stratified_holdout(spark, odd_dir)
        .toPandas()
        .groupby("price_bin")
        .held_out
    )
    assert by_bin.sum().tolist() == [math.ceil(size / 5) for size in by_bin.size()]
    shuffled_pdf = prices.shuffled_holdout(spark, odd_dir).toPandas()
    assert shuffled_pdf.held_out.sum() == math.ceil(len(shuffled_pdf) / 5)


def test_shuffled_folds_have_equal_sizes(spark, odd_dir):
    folds_pdf = prices.shuffled_folds(spark, odd_dir).toPandas()
    sizes = folds_pdf.fold.value_counts()
    assert set(folds_pdf.n_folds) == {len(sizes)} == {5}
    assert sizes.max() - sizes.min() <= 1


@pytest.mark.parametrize(
    ("n_rows", "expected"), [(3, 2), (149, 2), (150, 3), (250, 5), (10**9, 5)]
)
def test_small_inputs_get_fewer_folds(n_rows, expected):
    assert folds.choose_num_folds(n_rows) == expected


@pytest.mark.parametrize("n_rows", [3, 500, 1234])
def test_hash_based_folds_are_balanced_in_each_bin(spark, n_rows):
    df = spark.range(n_rows).selectExpr("id", "double(id % 3) AS label")
    folds_pdf = df.withColumn(
        "fold", folds.assign_fold_by_hash(df, "id", edges=[0, 0.5, 2])
    ).toPandas()
    sizes = pd.crosstab(folds_pdf.label > 0, folds_pdf.fold).reindex(
        columns=range(5), fill_value=0
    )
    assert (
        sizes.sum(axis=1).sum() == n_rows
        and (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()
    )
    assert (sizes[0] == -(-sizes.sum(axis=1) // 5)).all()


def test_shuffle_depends_on_seed_but_not_on_partitioning_or_cluster_size(
    spark, monkeypatch
):
    def collect_positions(df, seed=42):
        return dict(
            with_shuffled_position(df, "id", seed=seed)
            .select("id", "position")
            .collect()
        )

    ids_df = spark.range(500)
    baseline = collect_positions(ids_df)
    assert sorted(baseline.values()) == list(range(500))
    assert collect_positions(ids_df, seed=43) != baseline
    monkeypatch.setattr("shelfprice.operators.ranking.task_slots", lambda spark: 1000)
    assert collect_positions(ids_df.orderBy(desc("id")).repartition(7)) == baseline


def test_sorted_positions_use_code_point_order(spark, as_if_large):
    names = ["", " a", "B", "a", "é", "\uffff", "😀", *(f"n{i}" for i in range(200))]
    df = create_small_table(spark, [(name,) for name in names], "name string")
    ranked_rows = (
        with_sorted_position(df, ["name"]).select("position", "name").collect()
    )
    assert sorted(ranked_rows) == list(enumerate(sorted(names)))
