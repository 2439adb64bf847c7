"""Write web pages to WARC archives, and read archives of any size in parallel.

A task that starts in the middle of an archive cannot distinguish a record from payload bytes that
look like one, such as a nested archive. True record boundaries can only be found by following the
chain of record lengths from the start of the file, so reading takes three steps:

1. Scan each split for candidates: offsets that look like a record, each with its successor offset.
2. Use pointer jumping from offset 0 to find the first true record in each split.
3. Read each split sequentially from that entry offset. False candidates are never parsed.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    regexp_extract,
    sequence,
    sha2,
    unhex,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfprice.llm.warc_records import (
    GZIP_WBITS,
    WarcRecord,
    ArchiveSplit,
    parse_header_fields,
    payload_digest,
    serialize_record,
)
from shelfprice.llm.words import SLICE_BYTES, slice_batches
from shelfprice.operators.joins import broadcast_if_small, skew_aware_join
from shelfprice.session import materialize
from shelfprice.sources.location import Location
from shelfprice.sources.task_files import open_folder

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_RECORD_ID_TEMPLATE = "<urn:shelfprice:page:{}>"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_CANDIDATES_SCHEMA = pa.schema(
    {"file": pa.string(), **dict.fromkeys(["offset", "successor", "exit"], pa.int64())}
)
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(
            ["record_type", "record_id", "refers_to", "url", "date"], pa.string()
        ),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    compressed: bool = False,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record, and the others become revisit records without a payload. Only
    digests are shuffled to find duplicates. Each task writes one archive with a deterministic name,
    so a retry overwrites its own file. ``_SUCCESS`` is written last.

    A null ``html`` becomes an empty payload, and long payloads are not truncated. A null ``url`` is
    written as ``about:blank``, and whitespace in URLs is percent-encoded. Duplicate rows produce
    duplicate records of the same type. A page with a null id is always a response and is never
    referenced by a revisit. Other columns are ignored, and empty input produces no archives.
    """
    folder = Location(pages.sparkSession, str(output_dir))
    folder.create_folder()
    address = folder.address()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        records = (_build_page_record(date, **row) for row in rows)
        if (record := next(records, None)) is None:
            return
        file_name = (
            f"pages-{TaskContext.get().partitionId():06d}.warc{'.gz' * compressed}"
        )
        count = 0
        with open_folder(address).create(file_name) as archive:
            while record is not None:
                archive.write(
                    zlib.compress(record, wbits=GZIP_WBITS) if compressed else record
                )
                count, record = count + 1, next(records, None)
        yield pa.record_batch({"n_records": [count]})

    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    payloads_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    counts_df = _with_refers_to(payloads_df, min_revisit_bytes).mapInArrow(
        write_partition, "n_records long"
    )
    total_records = counts_df.agg(zeroifnull(F.sum("n_records"))).first()[0]
    (folder / "_SUCCESS").write_text("")
    return total_records


def read_archives(
    spark: SparkSession,
    archive_dir: str,
    split_bytes: int = 16 << 20,
    strict: bool = True,
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a directory as one row per record.

    Returns ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``, ``date``,
    ``payload_bytes``, ``payload_digest`` (base32 SHA-1) and ``payload``. Size and digest are
    computed from the payload. A revisit has no payload, so it reports the size and digest that its
    headers declare for the original.

    A corrupt or truncated record fails the job; if ``strict`` is false, the records that precede it
    in the file are returned instead. An empty file or directory yields no rows.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, split in _open_splits(batches, split_bytes):
            rows, buffered_bytes, offset = [], 0, split.start
            while offset < split.end and (record := split.record(offset)):
                rows.append({"file": path, "offset": offset, **_record_to_row(record)})
                buffered_bytes = buffered_bytes + len(record.block)
                offset = record.successor
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
            if strict and offset < split.end:
                raise ValueError(f"{path} has no whole record at offset {offset}")
            yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    listing_df = spark.read.load(
        str(archive_dir), "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    files_df = materialize(
        listing_df.select(col("path").alias("file"), "length").where("length > 0")
    )
    total_bytes, max_file_bytes = files_df.agg(
        zeroifnull(F.sum("length")), zeroifnull(F.max("length"))
    ).first()
    n_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // split_bytes + 1
    )
    split_starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    splits_df = files_df.select("file", split_starts.alias("offset")).repartition(
        n_partitions
    )
    entries_df = _find_reachable_offsets(
        files_df,
        _find_candidate_offsets(splits_df, split_bytes),
        max_file_bytes // split_bytes,
    )
    return entries_df.repartition(n_partitions).mapInArrow(
        read_splits, from_arrow_schema(_RECORDS_SCHEMA)
    )


def parse_page_id(record_id_col: str) -> Column:
    """Extract the page id from record ids written by ``write_archives``; null for any other id."""
    return regexp_extract(
        record_id_col, _RECORD_ID_TEMPLATE.format(r"(-?\d+)"), 1
    ).try_cast("long")


def _with_refers_to(payloads_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``: for a duplicate payload, the id of the canonical page that stores it."""
    hashed_df = payloads_df.withColumn("digest", unhex(sha2("payload", 256)))
    eligible_df = hashed_df.where(length("payload") >= min_revisit_bytes)
    digests_df = materialize(eligible_df.select("page_id", "digest"))
    groups_df = digests_df.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*")
    )
    duplicates_df = materialize(
        groups_df.where(col("count(1)") > 1).select("digest", "refers_to")
    )
    revisits_df = (
        skew_aware_join(digests_df, duplicates_df, "digest", "inner")
        .where("page_id < refers_to")
        .distinct()
    )
    # Including page_id in the join key avoids skew from duplicate payloads if this join shuffles.
    revisits_df = broadcast_if_small(materialize(revisits_df))
    return hashed_df.join(revisits_df, ["page_id", "digest"], "left").drop("digest")


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _RECORD_ID_TEMPLATE.format(
            "unknown" if page_id is None else page_id
        ),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\s\0-\x1f]", lambda m: quote(m[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    if refers_to is None:
        return serialize_record(fields, http_header + payload)
    fields |= {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _RECORD_ID_TEMPLATE.format(refers_to),
    }
    return serialize_record(fields, http_header)


def _open_splits(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[tuple[str, ArchiveSplit]]:
    """Yield each row's ``file`` and the byte range from its ``offset`` to the end of that split."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        folder, _, file_name = row["file"].rpartition("/")
        end = (row["offset"] // split_bytes + 1) * split_bytes
        with open_folder(folder).open(file_name) as file:
            yield row["file"], ArchiveSplit(
                file, row["offset"], end, file_name.endswith(".gz")
            )


def _find_candidate_offsets(splits_df: DataFrame, split_bytes: int) -> DataFrame:
    """Return each candidate's ``offset`` and ``successor``, and its chain's ``exit`` from the split.

    Hops within a split are resolved locally, so only hops between splits need distributed joins.
    ``exit`` is null if the chain breaks within the split.
    """

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, split in _open_splits(batches, split_bytes):
            successors = dict(reversed(list(split.candidates())))
            exits = {}
            for offset, successor in successors.items():
                exits[offset] = (
                    successor if successor >= split.end else exits.get(successor)
                )
            columns = [[path] * len(exits), exits, successors.values(), exits.values()]
            yield pa.record_batch(
                [list(column) for column in columns], _CANDIDATES_SCHEMA
            )

    return splits_df.mapInArrow(scan_splits, from_arrow_schema(_CANDIDATES_SCHEMA))


def _find_reachable_offsets(
    files_df: DataFrame, candidates_df: DataFrame, max_hops: int
) -> DataFrame:
    """Return the offsets at which the record chain from the start of each file enters a split.

    Each pointer jumping iteration follows the pointers from all offsets reached so far, then
    advances every pointer to its target's target, so ``k`` iterations cover ``2 ** k - 1`` hops.
    """
    join_keys = ["file", "offset"]
    reached_df = files_df.select("file", lit(0).cast("long").alias("offset"))
    pointers_df = materialize(candidates_df.dropna().select(*join_keys, "exit"))
    entry_candidates_df = reached_df.union(
        pointers_df.select("file", "exit")
    ).distinct()
    pointers_df = pointers_df.join(entry_candidates_df, join_keys)
    for _ in range(max_hops.bit_length()):
        pointers_df = materialize(pointers_df)
        next_offsets_df = reached_df.join(pointers_df, join_keys).select("file", "exit")
        reached_df = materialize(reached_df.union(next_offsets_df).distinct())
        pointers_df = pointers_df.join(
            pointers_df.toDF("file", "exit", "beyond"), ["file", "exit"]
        )
        pointers_df = pointers_df.select(*join_keys, col("beyond").alias("exit"))
    return (
        reached_df.join(files_df, "file")
        .where(col("offset") < col("length"))
        .select(*join_keys)
    )


def _record_to_row(record: WarcRecord) -> dict:
    fields = record.fields
    payload = record.block
    http_fields = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
        http_fields = parse_header_fields(http_header)
    if fields.get("warc-type") == "revisit":
        content_length = http_fields.get("content-length", "")
        size = (
            int(content_length) if re.fullmatch("[0-9]{1,18}", content_length) else None
        )
        payload = None
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    else:
        size = len(payload)
        digest = payload_digest(payload)
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
