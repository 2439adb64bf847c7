"""Tests for cluster-scale behaviour: physical plans, data skew handling and shared storage."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from shelfprice.operators.array_sums import CHUNK_LENGTH, sum_over_batches
from shelfprice.operators.joins import fits_broadcast, skew_aware_join
from shelfprice.plans import evaluation, extraction, prices
from shelfprice.session import collect_small, get_shared_dir
from shelfprice.sources.location import Location
from shelfprice.sources.task_files import open_folder
from tests.support import assert_same_rows


@pytest.fixture
def plan_of(spark, tiny_dir, monkeypatch, capsys):
    """Return a function that gets a job's physical plan, with small-table repartitioning off."""
    monkeypatch.setattr("shelfprice.sources.tables.SMALL_TABLE_BYTES_PER_CORE", 0)

    def explain(job):
        job(spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        extraction.catalog_basic_features,
        extraction.catalog_measure_features,
    ],
)
def test_text_features_avoid_shuffles_and_python_udfs(plan_of, job):
    plan = plan_of(job)
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<sample_id:bigint,catalog_content:string>" in plan


def test_small_dictionary_is_matched_in_single_scan(plan_of):
    plan = plan_of(extraction.assign_category)
    assert (
        plan.count("ReadSchema") == 1
        and "Exchange" not in plan
        and "Python" not in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        prices.stratified_folds,
        prices.shuffled_folds,
        evaluation.prediction_distribution,
    ],
)
def test_ranking_avoids_single_partition_shuffle(plan_of, job):
    plan = plan_of(job)
    assert "SinglePartition" not in plan and "catalog_content" not in plan
    assert "LessThan(price,Infinity)" in plan


def test_skew_join_distributes_hot_keys_across_partitions(
    spark, as_if_large, nothing_fits_broadcast, monkeypatch
):
    # The broadcast threshold fits the lookup rows for the hot keys, but not the full table.
    monkeypatch.setattr("shelfprice.operators.joins.BROADCAST_BYTES", 1000)
    join_key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END")
    skewed_df = spark.range(12_000, numPartitions=4).withColumn("key", join_key)
    lookup_df = spark.range(6000).selectExpr("id AS key", "-id AS value")
    joined_df = skew_aware_join(skewed_df, lookup_df, "key")
    assert sorted(joined_df.select("id", "value").collect()) == sorted(
        skewed_df.join(lookup_df, "key", "left").select("id", "value").collect()
    )
    hot_df = joined_df.withColumn("task", spark_partition_id()).filter(
        "key = 7 OR key IS NULL"
    )
    assert [size for *_, size in hot_df.groupBy("key", "task").count().collect()] == [
        1000
    ] * 8


def test_skew_join_salts_hot_key_when_lookup_rows_exceed_broadcast_threshold(
    spark, as_if_large, nothing_fits_broadcast, monkeypatch
):
    monkeypatch.setattr("shelfprice.operators.joins.task_slots", lambda spark: 64)
    skewed_df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS key", "map(1, 2) AS salt"
    )
    joined_df = skew_aware_join(
        skewed_df, spark.range(6000).selectExpr("id AS key", "-id AS value"), "key"
    )
    assert (
        joined_df.count()
        == joined_df.filter("value <=> if(key < 6000, -key, NULL)").count()
        == 9000
    )
    hot_df = joined_df.withColumn("task", spark_partition_id()).filter("key = 7")
    assert max(size for _, size in hot_df.groupBy("task").count().collect()) < 1500


@pytest.mark.parametrize(
    "job", [prices.stratified_folds, extraction.brand_price_summary]
)
def test_results_survive_loss_of_shuffle_output_and_cache(
    spark, odd_dir, as_if_large, job
):
    result_df = job(spark, odd_dir)
    expected = result_df.toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(result_df.toArrow(), expected)


def test_broadcast_threshold_is_measured_in_bytes(spark):
    def make_df(text_length):
        return spark.range(1000).selectExpr(
            f"repeat('x', int({text_length} + id)) AS text"
        )

    assert fits_broadcast(make_df(10)) and not fits_broadcast(make_df(100_000))


def test_sum_over_batches_handles_multi_chunk_arrays(spark):
    values = np.arange(3 * (CHUNK_LENGTH - 1), dtype=float).reshape(3, -1)
    total = sum_over_batches(
        spark.range(100), lambda batch: len(batch) * values, values.shape
    )
    assert np.array_equal(total, 100 * values)


def test_collect_small_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 runs"):
        collect_small(spark.range(4), "runs", limit=3)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_path_resolves_to_same_location_on_driver_and_executors(spark, tmp_path):
    path = f"{tmp_path}/50% #new?"
    open_folder(Location(spark, path).address()).write("a.gz", b"plain")
    assert (Location(spark, path) / "a.gz").read_bytes() == b"plain"
    with pytest.raises(ValueError, match="no scheme"):
        open_folder(path)
