import base64
import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from shelfprice.llm.jobs import archive_pages
from shelfprice.llm.warc import parse_page_id, read_archives, write_archives
from shelfprice.llm.warc_records import ArchiveSplit
from shelfprice.sources.tables import create_small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, read_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_resource_record(block):
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nNote: a\r\n  b\r\ncontent-length: %d"
        % len(block)
    )
    return header + b"\r\n\r\n" + block + b"\r\n\r\n"


def round_trip(spark, output_dir, rows, split_bytes=1 << 20, **kwargs):
    pages_df = with_conflicting_columns(
        create_small_table(spark, rows, PAGES_SCHEMA).repartition(2)
    )
    assert write_archives(pages_df, str(output_dir), **kwargs) == len(rows)
    records_df = read_archives(spark, str(output_dir), split_bytes)
    id_columns = {
        "page_id": parse_page_id("record_id"),
        "refers_to": parse_page_id("refers_to"),
    }
    return records_df.withColumns(id_columns).collect()


@pytest.mark.parametrize("compressed", [False, True])
def test_edge_case_pages_round_trip(spark, tmp_path, compressed):
    # Synthetic payloads: complete embedded records, and a header with an oversized Content-Length.
    warc_like_payloads = [
        make_resource_record(b"decoy").decode() * 40,
        "WARC/1.1\r\nContent-Length: 999\r\n\r\n",
    ]
    payloads = enumerate(EDGE_CASE_TEXTS[1:] + warc_like_payloads, -3)
    rows = [(n, "http://a.example/WARC/1.1", html) for n, html in payloads]
    result = round_trip(spark, tmp_path / "50% full", rows, 97, compressed=compressed)
    assert (
        sorted((row.page_id, row.url, row.payload.decode()) for row in result) == rows
    )
    assert all(row.payload_digest == digest(row.payload) for row in result)


@pytest.mark.parametrize("suffix", ["warc", "warc.gz"])
def test_nested_archives_are_not_parsed_as_records(spark, tmp_path, suffix):
    def encode_record(block):
        return (
            gzip.compress(make_resource_record(block), 0)
            if suffix.endswith("gz")
            else make_resource_record(block)
        )

    blocks = [encode_record(b"inner %d" % n) * n for n in range(12)]
    (tmp_path / f"nested.{suffix}").write_bytes(b"".join(map(encode_record, blocks)))
    (tmp_path / f"empty.{suffix}").touch()
    result = read_archives(spark, str(tmp_path), 200).orderBy("offset").collect()
    assert [row.payload for row in result] == blocks


def test_duplicate_payload_is_stored_under_largest_page_id(
    spark, tmp_path, nothing_fits_broadcast
):
    rows = [(n, f"http://a.example/{n}", "same é") for n in (1, 1, 9, 9, 4, None)]
    rows += [(20, None, None), (21, "http://a.example/a b\r\nWARC-Type: x", "")]
    result = round_trip(spark, tmp_path, rows)
    assert Counter((row.page_id, row.record_type, row.refers_to) for row in result) == {
        (1, "revisit", 9): 2,
        (4, "revisit", 9): 1,
        (9, "response", None): 2,
        (None, "response", None): 1,
        (20, "revisit", 21): 1,
        (21, "response", None): 1,
    }
    by_id = {row.page_id: row for row in result}
    assert by_id[4][-4:-1] == (7, digest("same é".encode()), None)
    assert by_id[20].url == "about:blank" and by_id[21].url.endswith(
        "a%20b%0D%0AWARC-Type:%20x"
    )


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    captured_at = datetime(2025, 3, 1, tzinfo=UTC)
    rows = [
        (1, "u:1", "abc"),
        (2, "u:2", "abc"),
        (3, "u:3", "abcd"),
        (4, "u:4", "abcd"),
    ]
    result = round_trip(
        spark, tmp_path, rows, min_revisit_bytes=4, captured_at=captured_at
    )
    assert [row.page_id for row in result if row.record_type == "revisit"] == [3]
    assert {row.date for row in result} == {"2025-03-01T00:00:00Z"}


def test_truncated_record_raises_only_in_strict_mode(spark, tmp_path):
    # Deliberately corrupt: the second record is truncated by one byte.
    (tmp_path / "cut.warc").write_bytes(
        make_resource_record(b"a")
        + make_resource_record(b"b" * 99)[:-1]
        + make_resource_record(b"c")
    )
    with pytest.raises(
        Exception, match=f"no whole record at offset {len(make_resource_record(b'a'))}"
    ):
        read_archives(spark, str(tmp_path), 64).collect()
    recovered = read_archives(spark, str(tmp_path), 64, strict=False).collect()
    assert [row.payload for row in recovered] == [b"a"]


@pytest.mark.parametrize("compressed", [False, True])
def test_candidates_exclude_record_with_invalid_terminator(compressed):
    # Deliberately corrupt: the second record has the correct length but an invalid terminator.
    records = [
        make_resource_record(b"a"),
        make_resource_record(b"b" * 9000)[:-1] + b"!",
        make_resource_record(b"c" * 3_000_000),
    ]
    first, second, third = map(gzip.compress, records) if compressed else records
    data = first + second + third
    split = ArchiveSplit(pa.BufferReader(data), 0, len(first + second) + 1, compressed)
    assert list(split.candidates()) == [
        (0, len(first)),
        (len(first + second), len(data)),
    ]


def test_recovered_records_are_independent_of_split_size(spark, tmp_path):
    # Deliberately corrupt: the second record has the correct length but an invalid terminator.
    records = [
        make_resource_record(b"a"),
        make_resource_record(b"b" * 99)[:-1] + b"!",
        make_resource_record(b"c"),
    ]
    (tmp_path / "cut.warc").write_bytes(b"".join(records))
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    for split_bytes in (160, 1 << 20):
        recovered = read_archives(
            spark, str(tmp_path), split_bytes, strict=False
        ).collect()
        assert [row.payload for row in recovered] == [b"a", b"a"]


def test_handles_empty_input(spark, tmp_path):
    assert round_trip(spark, tmp_path, []) == []


def test_sample_pages_have_expected_lengths_and_digests(spark, small_dir):
    payloads = {
        row["page_id"]: row["html"].encode() for row in read_rows(small_dir, "pages")
    }
    result = {
        row.page_id: row[1:3] for row in archive_pages(spark, small_dir).collect()
    }
    assert result == {
        page_id: (len(data), digest(data)) for page_id, data in payloads.items()
    }
