import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from shelfprice.operators.quantiles import (
    compute_group_medians,
    quantiles,
    compute_vector_quantiles,
)
from shelfprice.plans import prices
from shelfprice.sources.tables import create_small_table
from tests.support import INF, NAN, read_pandas, write_tables

PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.7, 0.999, 1]


def test_multi_pass_quantiles_are_exact_on_pathological_distributions(
    spark, monkeypatch
):
    monkeypatch.setattr("shelfprice.operators.quantiles.CELL_BUDGET", 16)
    rng = np.random.default_rng(1)
    columns = {
        "bell": rng.normal(size=3000),
        "huddled": 1e9 + rng.random(3000) * 1e-3,
        "mostly_tied": np.where(rng.random(3000) < 0.6, 9.99, rng.lognormal(size=3000)),
        "vast": rng.choice([-1, 1], 3000) * 10.0 ** rng.uniform(-300, 300, 3000),
    }
    df = spark.createDataFrame(pd.DataFrame(columns))
    results = compute_vector_quantiles(df, array(*columns), len(columns), PROBABILITIES)
    for values, result in zip(columns.values(), results, strict=True):
        assert result.count == 3000
        assert result.values == pytest.approx(
            np.quantile(values, PROBABILITIES), rel=1e-11, abs=0
        )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(-1e12, 1e12), min_size=1, max_size=60))
def test_quantiles_match_numpy(spark, values):
    df = create_small_table(spark, [(value,) for value in values], "x double")
    expected = np.quantile(values, [0, 0.25, 0.5, 1])
    assert quantiles(df, col("x"), [0, 0.25, 0.5, 1]).values == pytest.approx(expected)


def test_quantile_at_integer_rank_is_not_interpolated(spark):
    df = create_small_table(spark, [(float(x * x),) for x in range(91)], "x double")
    assert quantiles(df, col("x"), [0.7]).values == [63.0**2]


def test_quantiles_are_null_without_finite_values(spark):
    df = create_small_table(spark, [(None,), (NAN,), (INF,)], "x double")
    assert quantiles(df, col("x"), [0.5]) == (0, [None])


def test_medians_of_groups_spanning_partitions(spark, as_if_large):
    rng = np.random.default_rng(2)
    sizes = {
        "hot": 1000,
        "odd": 501,
        "pair": 2,
        "single": 1,
        **{f"g{i}": i for i in range(1, 30)},
    }
    pdf = pd.DataFrame({"key": np.repeat(list(sizes), list(sizes.values()))})
    pdf["smooth"], pdf["tied"] = rng.normal(size=len(pdf)), rng.poisson(2, len(pdf))
    pdf["tied"] = pdf.tied.astype(float)
    actual = compute_group_medians(
        spark.createDataFrame(pdf), "key", ["smooth", "tied"]
    ).toPandas()
    expected = pdf.groupby("key").median()
    pd.testing.assert_frame_equal(actual.set_index("key").sort_index(), expected)


def test_median_with_middle_values_in_different_partitions(spark, as_if_large):
    df = create_small_table(
        spark, [("k", float(x)) for x in (1, 2, 4, 8)], "key string, x double"
    )
    assert compute_group_medians(df, "key", ["x"]).collect() == [("k", 3.0)]


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    price = read_pandas(data_dir, "catalog_train").price
    price = price[np.isfinite(price)]
    rows = sorted(prices.approx_price_quantiles(spark, data_dir).collect())
    assert [row.permille for row in rows] == list(prices.CUT_POINTS)
    for permille, n, cut in rows:
        rank = permille / 1000 * n
        tolerance = 0.0001 * n + 1
        assert n == len(price) and (price == cut).any()
        assert (price < cut).sum() <= rank + tolerance and (
            price <= cut
        ).sum() >= rank - tolerance


def test_reports_keep_summary_rows_when_all_prices_are_null(spark, tmp_path):
    data_dir = write_tables(tmp_path, catalog_train=[(1, "", None, None)])
    cut_points = prices.approx_price_quantiles(spark, data_dir).collect()
    assert {row[1:] for row in cut_points} == {(0, None)}
    profile = prices.price_profile(spark, data_dir).collect()
    assert [row[1:] for row in profile] == [(0, 1, *[None] * 9)] * 4
    for job in (
        prices.remove_outliers_iqr,
        prices.price_quantile_bins,
        prices.stratified_folds,
    ):
        assert job(spark, data_dir).collect() == []


def test_equal_prices_form_one_bin(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, catalog_train=[(i, "", None, 0.1) for i in range(3)]
    )
    binned_rows = prices.price_quantile_bins(spark, data_dir).collect()
    assert {row[1:] for row in binned_rows} == {(0, 0.1, 0.1)}
    assert {
        row.skewness for row in prices.price_profile(spark, data_dir).collect()
    } == {0.0}
