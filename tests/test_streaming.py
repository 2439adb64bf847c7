"""Check that streaming jobs match batch results with out-of-order micro-batches and a crash."""

import pyarrow.parquet as pq
import pytest
from shelfprice.operators.changes import is_valid_change, get_latest_changes
from shelfprice.sources.location import Location
from shelfprice.sources.tables import read_table
from shelfprice.sql_definitions import sql_definitions
from shelfprice.streaming import jobs
from shelfprice.streaming.latest_table import MergeOnReadTable
from tests.odd_tables import make_edge_case_tables
from tests.support import to_arrow_table, assert_same_rows, run_sql, write_tables


def run_incrementally(spark, job, table_name, tmp_path):
    """Write the table as three files, running the job after each and simulating one crash."""
    source_tables = make_edge_case_tables()
    rows = source_tables[table_name]
    data_dir = write_tables(
        tmp_path / "in",
        catalog_train=source_tables["catalog_train"],
        true_prices=source_tables["true_prices"],
    )
    input_dir = tmp_path / "in" / f"{table_name}.parquet"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    for batch_id, batch in enumerate([rows[90:], rows[:40], rows[40:90]]):
        pq.write_table(
            to_arrow_table(table_name, batch), input_dir / f"part-{batch_id}.parquet"
        )
        result_df = job(spark, data_dir, str(output_dir))
        if batch_id == 1:
            # Simulate a crash after the batch is written but before its checkpoint commit.
            for commit_file in (output_dir / "checkpoint" / "commits").glob("*1*"):
                commit_file.unlink()
    return result_df.toArrow()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_feature_upsert, "catalog_updates"),
        (jobs.stream_running_smape, "run_predictions"),
        (jobs.stream_daily_price_bands, "catalog_updates"),
    ],
)
def test_out_of_order_and_replayed_input_matches_batch_result(
    spark, odd_dir, tmp_path, job, table
):
    expected = run_sql(sql_definitions()[job.__name__], odd_dir)
    assert_same_rows(run_incrementally(spark, job, table, tmp_path), expected)


@pytest.mark.parametrize(
    "job", [jobs.stream_feature_upsert, jobs.stream_daily_price_bands]
)
def test_empty_source_returns_no_rows(spark, tmp_path, job):
    (tmp_path / "catalog_updates.parquet").mkdir()
    assert job(spark, str(tmp_path)).collect() == []


def test_compaction_keeps_the_latest_rows(spark, odd_dir, tmp_path):
    changes_df = read_table(spark, odd_dir, "catalog_updates").filter(is_valid_change())
    table = MergeOnReadTable(
        Location(spark, str(tmp_path)), changes_df.schema, compact_after=2
    )
    for batch_id in range(4):
        table.upsert(changes_df.filter(f"update_id % 4 = {batch_id}"))
    assert len(list(tmp_path.glob("*/snapshot"))) == 1
    assert_same_rows(
        table.read().toArrow(),
        get_latest_changes(changes_df).select(*changes_df.columns).toArrow(),
    )
