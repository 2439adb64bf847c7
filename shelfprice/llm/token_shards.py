"""Read and write a corpus as Huffman-encoded token ids, in shard files sorted by document id.

A corpus directory contains:

``shards/*.huff``
    A header (magic, document count, block count, CRC-32 of the body); then each document's id,
    token count and byte count; then the bit offset of each block within its document; then the
    encoded token ids. All numbers are little-endian.
``manifest``
    A Parquet table with one row per shard, including its starting token offset. Only shards listed
    in the manifest belong to the corpus, so an orphan file from a failed task is harmless.
``code.json``
    The code length of each token id, and the number of ids per block. It is written last.
"""

import math
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, percentile_approx, zeroifnull

from shelfprice.llm.arrays import pack_runs, run_offsets, unpack_runs
from shelfprice.llm.huffman import EncodedDocuments, HuffmanCode, limited_code_lengths
from shelfprice.llm.staging import write_staging_table
from shelfprice.llm.tokenizing import broadcast_encoder
from shelfprice.llm.words import SLICE_BYTES, select_id_and_text, slice_batches
from shelfprice.session import task_slots
from shelfprice.sources.location import Location, scratch_folder
from shelfprice.sources.task_files import open_folder

MAGIC = b"HUFFIDS1"

# Approximate cap on the encoded bytes sorted per task; a larger corpus uses more partitions.
SORTED_BYTES_PER_TASK = 512 << 20

_HEADER_FORMAT = "<8sQQI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("n_ids", "<u4"), ("n_bytes", "<u4")])
_ENCODED_SCHEMA = "doc_id long, n_ids long, checkpoints binary, stream binary, part int"
_SHARDS_SCHEMA = (
    "file string, part int, number int, first_doc_id long, last_doc_id long, n_ids long"
)


def write_token_shards(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_id: int,
    max_code_bits: int = 20,
    ids_per_block: int = 256,
    shard_bytes: int = 32 << 20,
) -> None:
    """Tokenize each ``text``, append ``eos_id``, and write all ids in ascending ``doc_id`` order.

    Texts are tokenized once. A single Huffman code is built from corpus-wide token counts, and
    documents are encoded before they are sorted, so the only shuffle carries compressed ids.

    A null or empty text yields only ``eos_id``, and long texts are not truncated. Duplicate rows
    are all written; ties on ``doc_id`` are ordered by their encoded bytes. Rows with a null
    ``doc_id`` cannot be ordered and are dropped. Other columns are ignored. Empty input produces a
    corpus with no shards.
    """
    spark = documents.sparkSession
    folder = Location(spark, str(output_dir))
    folder.create_folder()
    with scratch_folder(spark) as scratch:
        tokens_df = write_staging_table(
            _tokenize_documents(documents, tokenizer_file, eos_id), scratch / "tokens"
        )
        counts = _count_token_ids(tokens_df)
        code = HuffmanCode(limited_code_lengths(counts, max_code_bits), ids_per_block)
        encoded_bytes = np.dot(counts, code.lengths) / 8
        n_partitions = max(
            task_slots(spark), math.ceil(encoded_bytes / SORTED_BYTES_PER_TASK)
        )
        shards_df = _write_shards(
            _encode_and_sort(tokens_df, code, n_partitions),
            folder / "shards",
            shard_bytes,
        )
        _with_start_offsets(
            write_staging_table(shards_df, scratch / "shards")
        ).write.parquet((folder / "manifest").path)
    (folder / "code.json").write_json(
        {"block_ids": ids_per_block, "lengths": code.lengths.tolist()}
    )


def read_token_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read a corpus as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned
    32-bit integers. A checksum mismatch in any shard fails the job.
    """
    folder = Location(spark, str(corpus_dir))
    code = HuffmanCode(**(folder / "code.json").read_json())
    address = (folder / "shards").address()

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            shard_batch = _parse_shard(
                open_folder(address).read(shard["file"]), shard["file"]
            )
            start = shard["start"]
            for chunk in slice_batches([shard_batch], "stream"):
                n_ids = chunk["n_ids"].to_numpy()
                checkpoints, _ = unpack_runs(chunk["checkpoints"], "<u4")
                encoded = EncodedDocuments(
                    *unpack_runs(chunk["stream"], np.uint8), n_ids, checkpoints
                )
                ids = pack_runs(code.decode(encoded), n_ids)
                starts = start + run_offsets(n_ids)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "start": starts[:-1],
                        "n_tokens": n_ids,
                        "ids": ids,
                    }
                )
                start = starts[-1]

    manifest_df = spark.read.parquet((folder / "manifest").path).select("file", "start")
    return manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "start"
    ).mapInArrow(decode_shards, "doc_id long, start long, n_tokens long, ids binary")


def _tokenize_documents(
    documents: DataFrame, tokenizer_file: str, eos_id: int
) -> DataFrame:
    """Tokenize each document. The first row of each slice also holds that slice's token counts."""
    encoder_factory = broadcast_encoder(documents.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_factory()
        for batch in slice_batches(batches, limit=2 * SLICE_BYTES):
            ids, lengths = encoder.encode(batch["text"], eos_id)
            counts = np.bincount(ids)
            distinct_ids = np.flatnonzero(counts)
            offsets = np.append(0, np.full(len(batch), len(distinct_ids))).astype(
                np.int32
            )
            count_map = pa.MapArray.from_arrays(
                offsets, pa.array(distinct_ids), pa.array(counts[distinct_ids])
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": pack_runs(ids, lengths),
                    "tally": count_map,
                }
            )

    texts_df = select_id_and_text(documents).filter(col("doc_id").isNotNull())
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, ids binary, tally map<long, long>"
    )


def _count_token_ids(tokens_df: DataFrame) -> np.ndarray:
    """Count each token id's occurrences, collecting only one total per vocabulary entry."""
    totals = (
        tokens_df.select(explode("tally")).groupBy("key").agg(F.sum("value")).toArrow()
    )
    ids, occurrences = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = occurrences
    return counts


def _encode_and_sort(
    tokens_df: DataFrame, code: HuffmanCode, n_partitions: int
) -> DataFrame:
    # Compute range boundaries from doc_id alone; sampling the encoded rows would encode them twice.
    probabilities = lit(np.arange(1, n_partitions + 1) / n_partitions)
    quantiles = tokens_df.agg(
        percentile_approx("doc_id", probabilities, 100 * n_partitions)
    ).first()[0]
    boundaries = np.array((quantiles or [])[:-1], np.int64)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids", SLICE_BYTES // 4):
            encoded = code.encode(*unpack_runs(batch["ids"], "<u4"))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_ids": encoded.n_ids,
                    "checkpoints": pack_runs(
                        encoded.checkpoints, code.block_counts(encoded.n_ids)
                    ),
                    "stream": pack_runs(encoded.stream, encoded.n_bytes),
                    "part": np.searchsorted(
                        boundaries, batch["doc_id"].to_numpy()
                    ).astype(np.int32),
                }
            )

    encoded_df = tokens_df.select("doc_id", "ids").mapInArrow(
        encode_batches, _ENCODED_SCHEMA
    )
    return encoded_df.repartitionById(n_partitions, "part").sortWithinPartitions(
        "doc_id", "stream"
    )


def _write_shards(
    encoded_df: DataFrame, folder: Location, shard_bytes: int
) -> DataFrame:
    address = folder.address()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, shard in enumerate(_group_into_shards(batches, shard_bytes)):
            file_name = f"{shard['part'][0].as_py():06d}-{shard_index:05d}-{uuid.uuid4().hex[:12]}.huff"
            open_folder(address).write(file_name, _serialize_shard(shard))
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "part": shard["part"][:1],
                    "number": pa.array([shard_index], pa.int32()),
                    "first_doc_id": shard["doc_id"][:1],
                    "last_doc_id": shard["doc_id"][-1:],
                    "n_ids": [shard["n_ids"].sum().as_py()],
                }
            )

    return encoded_df.mapInArrow(write_partition, _SHARDS_SCHEMA)


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches, "stream", min(shard_bytes, SLICE_BYTES)):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= shard_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _with_start_offsets(shards_df: DataFrame) -> DataFrame:
    """Add each shard's ``start`` token offset with a prefix sum across, then within, partitions."""
    preceding_partitions = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals_df = shards_df.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    offsets_df = partition_totals_df.select(
        "part", zeroifnull(F.sum("n_ids").over(preceding_partitions)).alias("start")
    )
    running_total = F.sum("n_ids").over(Window.partitionBy("part").orderBy("number"))
    joined_df = shards_df.join(offsets_df, "part")
    start = col("start") + running_total - col("n_ids")
    return joined_df.withColumn("start", start).drop("part", "number")


def _serialize_shard(shard: pa.RecordBatch) -> bytes:
    stream, n_bytes = unpack_runs(shard["stream"], np.uint8)
    checkpoints, _ = unpack_runs(shard["checkpoints"], "<u4")
    entries = np.rec.fromarrays(
        [shard["doc_id"], shard["n_ids"], n_bytes], dtype=_INDEX_ENTRY_DTYPE
    )
    body = b"".join([entries.tobytes(), checkpoints.data, stream.data])
    return (
        struct.pack(
            _HEADER_FORMAT, MAGIC, len(entries), len(checkpoints), zlib.crc32(body)
        )
        + body
    )


def _parse_shard(data: bytes, file_name: str) -> pa.RecordBatch:
    magic, n_documents, n_blocks, checksum = struct.unpack_from(
        _HEADER_FORMAT, data.ljust(_HEADER_BYTES)
    )
    body = memoryview(data)[_HEADER_BYTES:]
    if magic != MAGIC or zlib.crc32(body) != checksum:
        raise ValueError(f"shard {file_name} is damaged")
    entries = np.frombuffer(body, _INDEX_ENTRY_DTYPE, n_documents)
    checkpoints = np.frombuffer(body, "<u4", n_blocks, entries.nbytes)
    stream = np.frombuffer(body, np.uint8, offset=entries.nbytes + checkpoints.nbytes)
    # Only the first block of a document starts at bit 0.
    block_counts = np.diff(np.flatnonzero(checkpoints == 0), append=n_blocks)
    return pa.record_batch(
        {
            "doc_id": entries["doc_id"].copy(),
            "n_ids": entries["n_ids"].astype(np.int64),
            "checkpoints": pack_runs(checkpoints, block_counts),
            "stream": pack_runs(stream, entries["n_bytes"]),
        }
    )
