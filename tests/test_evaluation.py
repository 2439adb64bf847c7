import json
import logging

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfprice.functions import metrics
from shelfprice.operators import resampling
from shelfprice.plans import evaluation
from shelfprice.sources.tables import create_small_table
from tests.support import (
    current_version_dir,
    read_csv_folder,
    read_pandas,
    smape,
    write_tables,
)


def compute_metric(spark, metric_fn, pairs):
    df = create_small_table(spark, pairs, "predicted double, actual double")
    return df.agg(metric_fn(col("predicted"), col("actual"))).first()[0]


def filter_finite_prices(pdf):
    return pdf[np.isfinite(pdf.price)]


@pytest.mark.parametrize(
    "measure", [metrics.smape_raw, metrics.smape_masked, metrics.smape_floor]
)
def test_smape_is_symmetric_and_skips_nulls(spark, measure):
    pairs = [(120.0, 100.0), (100.0, 120.0), (None, 1.0), (1.0, None)]
    assert compute_metric(spark, measure, pairs) == pytest.approx(18.18, abs=0.005)
    assert compute_metric(spark, measure, pairs[2:]) is None


def test_smape_definitions_differ_at_zero(spark):
    assert compute_metric(spark, metrics.smape_raw, [(0.0, 0.0)]) is None
    assert compute_metric(spark, metrics.smape_masked, [(-5.0, 0.0)]) == 0
    assert compute_metric(spark, metrics.smape_floor, [(0.03, 0.0)]) == pytest.approx(
        100
    )


def test_evaluate_files_writes_metrics_json_and_report(spark, tmp_path, caplog):
    (tmp_path / "run.csv").write_text("price,sample_id\n120,1\n5,3\n")
    (tmp_path / "truth.csv").write_text("sample_id,price\n1,100\n2,7\n")
    paths = [str(tmp_path / name) for name in ("run.csv", "truth.csv", "out")]
    (row,) = evaluation.evaluate_files(spark, *paths).collect()
    assert (row.n_samples, row.n_missing, row.n_extra, row.meets_target) == (
        1,
        1,
        1,
        False,
    )
    assert (
        "no prediction for 1 products" in caplog.text
        and "1 rows without" in caplog.text
    )
    (saved,) = json.loads(
        (current_version_dir(tmp_path / "out") / "metrics.json").read_text()
    )
    assert saved["smape"] == saved["bands"][0]["smape"] == row.smape
    report = (current_version_dir(tmp_path / "out") / "report.txt").read_text()
    assert (
        "misses the SMAPE target" in report and "18.18" in report and "100_up" in report
    )


def test_evaluate_files_supports_log_scale_predictions(spark, tmp_path):
    (tmp_path / "run.csv").write_text(f"sample_id,price\n1,{np.log1p(120)}\n")
    (tmp_path / "truth.csv").write_text("sample_id,price\n1,100\n")
    paths = [str(tmp_path / name) for name in ("run.csv", "truth.csv")]
    assert evaluation.evaluate_files(
        spark, *paths, scale="log1p"
    ).first().mae == pytest.approx(20)


def test_evaluate_files_raises_on_missing_file_or_column(spark, tmp_path):
    run_path = tmp_path / "run.csv"
    with pytest.raises(FileNotFoundError):
        evaluation.evaluate_files(spark, str(run_path), str(run_path))
    run_path.write_text("sample_id,cost\n1,2\n")
    with pytest.raises(ValueError, match="lacks the column price"):
        evaluation.evaluate_files(spark, str(run_path), str(run_path))


def test_repaired_submissions_are_partitioned_by_run_and_replaced_on_rerun(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "shelfprice")
    for name in ("old", "new"):
        data_dir = write_tables(
            tmp_path / name,
            catalog_test=[(1, "", None), (2, "", None)],
            run_predictions=[(name, 1, 2.0), (name, 1, 4.0), ("other", 2, -1.0)],
        )
        evaluation.repair_submissions(spark, data_dir, str(tmp_path / "out"))
    rows_by_partition = {
        folder.name: sorted(read_csv_folder(folder).itertuples(index=False))
        for folder in (current_version_dir(tmp_path / "out") / "submissions").glob(
            "run_name=*"
        )
    }
    assert rows_by_partition == {
        "run_name=new": [(1, 3.0), (2, 19.99)],
        "run_name=other": [(1, 19.99), (2, 0.01)],
    }
    assert "'new': 1" in caplog.text


def test_item_errors_are_rounded_only_in_csv_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, run_predictions=[("a", 1, 4.001)], true_prices=[(1, 3.0)]
    )
    (row,) = evaluation.item_errors(spark, data_dir, str(tmp_path / "out")).collect()
    assert row.absolute_error == pytest.approx(1.001)
    written_pdf = read_csv_folder(current_version_dir(tmp_path / "out") / "errors")
    assert written_pdf.to_numpy().tolist() == [["a", 1, 3.0, 4.001, 1.0, 33.37]]


def test_random_baseline_approximates_all_pairs_smape(spark, data_dir):
    train_prices = filter_finite_prices(
        read_pandas(data_dir, "catalog_train")
    ).price.to_numpy()
    true_prices = filter_finite_prices(
        read_pandas(data_dir, "true_prices")
    ).price.to_numpy()
    expected = smape(train_prices[:, None], true_prices)
    rows = sorted(evaluation.random_price_baseline(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (trial, len(true_prices)) for trial in range(1, 11)
    ]
    scores = [row.smape for row in rows]
    assert len(set(scores)) == 10
    assert scores == pytest.approx([expected] * 10, abs=200 / len(true_prices) ** 0.5)
    assert rows[0].mean_smape == pytest.approx(np.mean(scores))
    assert rows[0].mean_smape == pytest.approx(
        expected, abs=60 / len(true_prices) ** 0.5
    )
    rerun_rows = sorted(evaluation.random_price_baseline(spark, data_dir).collect())
    assert [row.smape for row in rerun_rows] == pytest.approx(scores, rel=1e-12)


def test_random_baseline_is_empty_without_training_prices(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, catalog_train=[(1, "", "", None)], true_prices=[(1, 2.0)]
    )
    assert evaluation.random_price_baseline(spark, data_dir).collect() == []


def test_bootstrap_interval_matches_normal_approximation(spark, small_dir):
    labels = filter_finite_prices(read_pandas(small_dir, "true_prices"))
    pairs = filter_finite_prices(read_pandas(small_dir, "run_predictions")).merge(
        labels, on="sample_id"
    )
    pairs["error"] = list(map(smape, pairs.price_x, pairs.price_y))
    rows = evaluation.smape_bootstrap_interval(spark, small_dir).collect()
    assert {row.run_name for row in rows} == set(pairs.run_name)
    for name, n_samples, mean, low, high in rows:
        errors = pairs.error[pairs.run_name == name]
        std_error = errors.std(ddof=0) / len(errors) ** 0.5
        assert (n_samples, mean) == pytest.approx((len(errors), errors.mean()))
        expected = (mean - 1.96 * std_error, mean + 1.96 * std_error)
        assert (low, high) == pytest.approx(expected, abs=0.8 * std_error)


def test_bootstrap_resamples_duplicate_rows_independently(spark):
    half_wrong_df = spark.range(50_000).selectExpr(
        "'run' AS run_name", "1D + 2 * (id % 2) AS predicted", "1D AS actual"
    )
    single_row_df = create_small_table(
        spark, [("lone", 3.0, 1.0)], half_wrong_df.schema.toDDL()
    )
    single, row = sorted(
        resampling.bootstrap_smape(half_wrong_df.union(single_row_df)).collect()
    )
    assert single[1:] == pytest.approx((1, 100, 100, 100))
    assert row.smape_high - row.smape_low == pytest.approx(
        2 * 1.96 * 50 / 50_000**0.5, rel=0.25
    )
