"""Tests for data ingestion. The CSV files are synthetic, and many are deliberately malformed."""

import csv
import io
import re
from collections import Counter
from datetime import datetime

import pytest

from shelfprice.plans import ingestion
from shelfprice.session import materialize
from shelfprice.sources import deliveries, outputs, tables
from shelfprice.sources.location import Location
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    current_version_dir,
    read_pandas,
    write_tables,
)

HEADER = "sample_id,catalog_content,image_link,price"
MAX_FILE_LENGTH_CONFIG = "spark.sql.sources.binaryFile.maxLength"
CSV_FILES = {
    "quoting.csv": f'{HEADER}\n1,"a,""b""\r\n\nc\\", x ,1.5\n"2","",,""\n\n3,\\,"""",-4',
    "crlf.csv": f"\r\n{HEADER}\r\n7,a,b,1\r\n\r\n7,a,b,1\r\n",
    "faults.csv": f'{HEADER}\n1,a,b\n1,a,b,2,\n""\n,a,b,1\n 1,a,b,1\n{2**63},a,b,1\n"1\n",a,b,1\n'
    f"1,a,b,1.\n1,a,b,nan\n1,a,b, \n{-(2**63)},a,b,0\n",
    "empty.csv": "",
    "header_only.csv": HEADER,
    "other_header.csv": "id,text,link,price\n1,a,b,2\n",
}


def classify_records(files):
    """Parse files with Python's CSV reader and yield (file name, validation status, record).

    Header rows and files without the expected header are skipped.
    """
    for name, content in files:
        records = [
            record for record in csv.reader(io.StringIO(content, newline="")) if record
        ]
        for record in records[1:] if records[:1] == [HEADER.split(",")] else []:
            if len(record) != 4:
                status = "bad_shape"
            elif (
                not re.fullmatch("-?[0-9]+", record[0])
                or not -(2**63) <= int(record[0]) < 2**63
            ):
                status = "bad_id"
            elif not re.fullmatch(r"(-?[0-9]+(\.[0-9]+)?)?", record[3]):
                status = "bad_price"
            else:
                status = "accepted"
            yield name, status, record


def count_accepted_records(files):
    records = [
        (name, *fields)
        for name, status, fields in classify_records(files)
        if status == "accepted"
    ]
    return Counter(
        (
            name,
            int(sample_id),
            content or None,
            link or None,
            float(price) if price else None,
        )
        for name, sample_id, content, link, price in records
    )


@pytest.fixture
def delivered(small_dir):
    return [
        *CSV_FILES.items(),
        *read_pandas(small_dir, "catalog_csv").itertuples(index=False),
    ]


def test_ingest_matches_python_csv_reader(spark, tmp_path, delivered):
    data_dir = write_tables(tmp_path, catalog_csv=delivered)
    assert Counter(
        ingestion.ingest_catalog_csv(spark, data_dir).collect()
    ) == count_accepted_records(delivered)


def test_audit_counts_each_record_under_first_validation_error(
    spark, tmp_path, delivered
):
    expected = Counter(
        (name, status) for name, status, _ in classify_records(delivered)
    )
    null_price_counts = Counter(
        row[0] for row in count_accepted_records(delivered).elements() if row[4] is None
    )
    audit_df = ingestion.audit_catalog_csv(
        spark, write_tables(tmp_path, catalog_csv=delivered)
    )
    rows = {row.file_name: row for row in audit_df.collect()}
    assert len(rows) == len(delivered)
    for name, row in rows.items():
        counts = [
            expected[name, status]
            for status in (*deliveries.RECORD_ERROR_TYPES, "accepted")
        ]
        assert row[2:] == (sum(counts), *counts, null_price_counts[name])
    assert {name for name in CSV_FILES if not rows[name].header_ok} == {
        "empty.csv",
        "other_header.csv",
    }


def test_ingest_tolerates_malformed_quoting_and_large_fields(spark, tmp_path):
    large_field = 'a""' * 200_000
    files = [
        ("open.csv", f'{HEADER}\n1,"a,b,2\n2,a"b,"c"d,3\n'),
        ("huge.csv", f'{HEADER}\n5,"{large_field}",,'),
    ]
    rows = ingestion.ingest_catalog_csv(
        spark, write_tables(tmp_path, catalog_csv=files)
    ).collect()
    assert ("huge.csv", 5, 'a"' * 200_000, None, None) in rows


@pytest.mark.parametrize("few", [0, deliveries.FEW_FILES])
def test_folder_load_is_idempotent_and_quarantines_bad_records(
    spark, tmp_path, monkeypatch, few
):
    monkeypatch.setattr(deliveries, "FEW_FILES", few)
    input_dir = tmp_path / "inbox"
    table_dir = tmp_path / "table"
    input_dir.mkdir()
    files = dict(CSV_FILES)

    def load():
        for name, content in files.items():
            (input_dir / name).write_bytes(content.encode())
        return Counter(
            ingestion.ingest_catalog_csv(
                spark, "", str(table_dir), str(input_dir)
            ).collect()
        )

    assert load() == count_accepted_records(files.items())
    files["late + 100% new.csv"] = f"{HEADER}\n9,new,,3\n"
    assert load() == count_accepted_records(files.items())
    (current_version_dir(table_dir) / "_COMPLETE").unlink()
    assert load() == load() == count_accepted_records(files.items())
    quarantined_rows = deliveries.read_quarantine(
        Location(spark, str(table_dir))
    ).collect()
    assert Counter((row.file_name, row.verdict) for row in quarantined_rows) == {
        ("faults.csv", "bad_shape"): 3,
        ("faults.csv", "bad_id"): 4,
        ("faults.csv", "bad_price"): 3,
        ("other_header.csv", "bad_header"): 1,
        ("empty.csv", "bad_header"): 1,
    }


def test_audit_is_identical_for_folder_and_table_inputs(spark, tmp_path):
    files = CSV_FILES | {"B.CSV": HEADER, "empty + 100% é.Csv": ""}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    data_dir = write_tables(tmp_path, catalog_csv=files.items())
    folder_audit = ingestion.audit_catalog_csv(spark, "", data_dir).toArrow()
    assert_same_rows(
        folder_audit, ingestion.audit_catalog_csv(spark, data_dir).toArrow()
    )


def test_split_reads_preserve_records_and_record_numbers(spark, tmp_path):
    files = CSV_FILES | {
        "long + 100% é.csv": f'{HEADER}\n1,"'
        + 'é""\n' * 20
        + f'",b,2\n{HEADER}\n2,a,b,3',
        "open.csv": f'{HEADER}\n1,"a,b,2\n' + "2,a,b,3\n" * 9,
        "late_header.csv": "\n" * 50 + f"{HEADER}\n1,a,b,2\n" + "\n" * 70,
        "wrong_header.csv": f"{'x' * 45}\n{HEADER}\n1,a,b,2\n",
        "blank.csv": "\r\n" * 40,
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    unsplit_df = deliveries.read_delivery_folder(spark, tmp_path)
    split_df = materialize(
        deliveries.read_delivery_folder(spark, tmp_path, part_bytes=43)
    )
    assert split_df.count() > len(files)
    actual, expected = (
        Counter(deliveries.validate_records(df).collect())
        for df in (split_df, unsplit_df)
    )
    assert actual == expected


def test_file_exceeding_max_length_is_loaded_exactly_once(spark, tmp_path):
    content = HEADER + "".join(f'\n{n},"two\nlines",,{n}' for n in range(300))
    (tmp_path / "large.csv").write_text(content)
    spark.conf.set(MAX_FILE_LENGTH_CONFIG, 3000)
    try:
        for _ in range(2):
            df = ingestion.ingest_catalog_csv(
                spark, "", tmp_path / "_table", tmp_path, 3000
            )
            assert Counter(df.collect()) == count_accepted_records(
                [("large.csv", content)]
            )
    finally:
        spark.conf.unset(MAX_FILE_LENGTH_CONFIG)


def test_rerun_does_not_read_already_loaded_files(spark, tmp_path):
    (tmp_path / "old.csv").write_text(HEADER)
    table_location = Location(spark, str(tmp_path / "_table"))
    deliveries.load_new_files(
        deliveries.read_delivery_folder(spark, tmp_path), table_location
    )
    (tmp_path / "new.csv").write_text(HEADER)
    # Make the already loaded file exceed the max length, so reading its contents raises an error.
    (tmp_path / "old.csv").write_text(HEADER * 10)
    spark.conf.set(MAX_FILE_LENGTH_CONFIG, str(len(HEADER)))
    try:
        files_df = deliveries.read_delivery_folder(spark, tmp_path)
        assert deliveries.filter_new_files(files_df, table_location).collect() == [
            ("new.csv", HEADER)
        ]
        with pytest.raises(Exception, match="exceeds the max length"):
            files_df.collect()
    finally:
        spark.conf.unset(MAX_FILE_LENGTH_CONFIG)


def test_upsert_is_idempotent_and_independent_of_batching(spark, tmp_path, odd_dir):
    expected = ingestion.upsert_catalog(
        spark, odd_dir, str(tmp_path / "whole")
    ).toArrow()
    source_tables = make_edge_case_tables()
    updates = source_tables["catalog_updates"]
    for batch_id, batch in enumerate([updates[60:], updates[:60], updates[30:90]]):
        data_dir = write_tables(
            tmp_path / str(batch_id),
            catalog_train=source_tables["catalog_train"],
            catalog_updates=batch,
        )
        merged_df = ingestion.upsert_catalog(spark, data_dir, str(tmp_path / "parts"))
    assert_same_rows(merged_df.toArrow(), expected)
    quarantine_df = spark.read.parquet(
        str(current_version_dir(tmp_path / "whole") / "quarantine")
    )
    assert quarantine_df.count() == sum(
        row[1] is None or row[5] is None for row in updates
    )


def test_small_upserts_write_only_changes_until_compaction(spark, tmp_path):
    catalog = [(i, "old", None, 1.0) for i in range(50)]
    output_dir = tmp_path / "out"
    writes = []
    for day in range(1, 5):
        timestamp = datetime(2025, 3, day)
        updates = [(day, 48 + day % 3, "new", None, float(day), timestamp, timestamp)]
        data_dir = write_tables(
            tmp_path / str(day), catalog_train=catalog, catalog_updates=updates
        )
        merged_df = ingestion.upsert_catalog(
            spark, data_dir, str(output_dir), compact_after=2
        )
        (table_dir,) = current_version_dir(output_dir).glob("[cs]*")
        writes.append((table_dir.name, spark.read.parquet(str(table_dir)).count()))
    assert writes == [
        ("snapshot", 50),
        ("changes", 1),
        ("changes", 1),
        ("snapshot", 51),
    ]
    changed = (
        merged_df.where("status != 'kept'")
        .select("sample_id", "price", "status")
        .collect()
    )
    assert sorted(changed) == [
        (48, 3, "updated"),
        (49, 4, "updated"),
        (50, 2, "inserted"),
    ]


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    location = Location(spark, str(tmp_path))
    with outputs.publish(location) as version:
        (version / "note").write_text("first")
    with pytest.raises(RuntimeError), outputs.publish(location) as version:
        (version / "note").write_text("half")
        raise RuntimeError("stopped")
    assert (outputs.get_current_version(location) / "note").read_text() == "first"
    with outputs.publish(location) as version:
        (version / "note").write_text("second")
    assert (outputs.get_current_version(location) / "note").read_text() == "second"


def test_catalog_csv_round_trip(spark, tmp_path, small_dir):
    catalog_df = tables.read_table(spark, small_dir, "catalog_train").replace("", None)
    reordered_df = catalog_df.select(*reversed(catalog_df.columns))
    outputs.write_csv(
        reordered_df, Location(spark, str(tmp_path / "catalog_train.csv"))
    )
    loaded_df = tables.read_table(spark, str(tmp_path), "catalog_train").select(
        *catalog_df.columns
    )
    assert_same_rows(loaded_df.toArrow(), catalog_df.toArrow())


def test_train_catalog_is_required_and_test_catalog_is_optional(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="catalog_train"):
        ingestion.prepare_training_data(spark, str(tmp_path))
    data_dir = write_tables(
        tmp_path, catalog_train=[(1, None, None, -1.0), (2, "a", "b", None)]
    )
    prepared_df = ingestion.prepare_training_data(spark, data_dir)
    assert prepared_df.collect() == [("train", 1, "", None, -1.0)]


def test_enforce_schema_validates_columns_and_types(spark):
    def enforce_prices_schema(schema):
        return tables.enforce_schema(
            tables.create_small_table(spark, [], schema),
            tables.PRICES_SCHEMA,
            "the input",
        )

    assert (
        enforce_prices_schema("sample_id int, price long").schema
        == tables.PRICES_SCHEMA
    )
    with pytest.raises(ValueError, match="lacks the column price"):
        enforce_prices_schema("sample_id long")
    with pytest.raises(ValueError, match="price of the input is string"):
        enforce_prices_schema("sample_id long, price string")


def test_union_catalogs_keeps_only_shared_columns(spark):
    train_df = tables.create_small_table(
        spark, [(1, "x", 2.0)], "sample_id long, extra string, price double"
    )
    test_df = tables.create_small_table(
        spark, [(1, 9.0)], "sample_id long, price double"
    )
    assert tables.union_catalogs(train_df, test_df).collect() == [
        ("train", 1, 2.0),
        ("test", 1, None),
    ]
