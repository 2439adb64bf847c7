"""Stupid-backoff language-model scores (Brants et al., 2007), computed with aggregations and joins.

A word's score is ``count(n-gram) / count(context)`` for the longest observed n-gram ending at that
word, multiplied by the backoff factor once per dropped context word. A unigram's denominator is the
corpus word count, and an unseen word backs off one more time, to a count of 1.

The model is never collected on a single node. It is a table partitioned by n-gram hash:

1. Batch documents into blocks and explode each block into its distinct n-grams. A frequent n-gram
   therefore appears once per block, regardless of how often it occurs.
2. Group the n-grams by hash bucket and sum their counts to build the count table.
3. Join the n-grams to the count table on bucket to look up the counts each block needs.
4. Convert counts to word scores within each block and sum them per document.

All n-grams for a block and bucket are packed into one row as a sorted array, which keeps the shuffle
near eight bytes per n-gram. N-grams are identified by a 64-bit hash of their lowercased words.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    try_divide,
    xxhash64,
    zeroifnull,
)

from shelfprice.llm.arrays import pack_runs, run_ids, run_ranges, run_sums, unpack_runs
from shelfprice.llm.staging import write_staging_table
from shelfprice.llm.words import (
    casefold_hashes,
    select_id_and_text,
    slice_batches,
    split_words,
    window_hashes,
)
from shelfprice.session import materialize, task_slots
from shelfprice.sources.location import scratch_folder

BLOCK_BYTES = 4 << 20
NGRAMS_PER_BUCKET = 1 << 20

# The most frequent n-grams appear in every block. To limit skew, blocks are salted into lanes of
# about this many blocks, and each lane is aggregated and joined separately.
BLOCKS_PER_LANE = 100_000

_BLOCKS_SCHEMA = "doc_ids array<long>, n_words long, per_text binary, vocabulary binary, codes binary"
_NGRAMS_SCHEMA = "bucket long, block long, grams binary, counts binary"
_COUNTS_SCHEMA = "bucket long, grams binary, counts binary"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backed_off long, n_unseen long, log10_score double"
)


class _BucketLayout(NamedTuple):
    order: int
    buckets: int
    lanes: int
    passes: int


def compute_backoff_scores(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    passes: int = 3,
) -> DataFrame:
    """Score every word of each ``text`` using the counts of all n-grams up to ``order``.

    Counts come from ``corpus``. If it is omitted, scoring is leave-one-out over ``documents``, since
    a document would otherwise match all of its own n-grams. Buckets are processed in ``passes``
    passes; more passes use less disk and give the same result.

    Returns ``doc_id``, ``n_words``, ``n_backed_off`` (words that dropped context or are unseen),
    ``n_unseen``, the summed ``log10_score``, and ``perplexity`` (``10 ** -mean_score``).

    A null or empty text has no words, score 0 and a null perplexity. Long texts are not truncated.
    Each row is a separate document, even with a null or duplicate ``doc_id``, so duplicates
    contribute to each other's counts. Other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    leave_one_out = corpus is None
    with scratch_folder(spark) as scratch:
        doc_df = write_staging_table(_encode_blocks(documents), scratch / "scored")
        corpus_df = (
            doc_df
            if leave_one_out
            else write_staging_table(_encode_blocks(corpus), scratch / "counted")
        )
        n_blocks, n_corpus_words = corpus_df.agg(
            count("*"), zeroifnull(F.sum("n_words"))
        ).first()
        n_words = n_corpus_words
        if not leave_one_out:
            combined_df = corpus_df.union(doc_df)
            n_blocks, n_words = combined_df.agg(
                count("*"), zeroifnull(F.sum("n_words"))
            ).first()
        n_buckets = max(
            passes * task_slots(spark), math.ceil(order * n_words / NGRAMS_PER_BUCKET)
        )
        layout = _BucketLayout(
            order, n_buckets, n_blocks // BLOCKS_PER_LANE + 1, passes
        )

        lookups = []
        for pass_idx in range(passes):
            doc_ngrams = _explode_ngrams(doc_df, layout, pass_idx)
            corpus_ngrams = (
                doc_ngrams
                if leave_one_out
                else _explode_ngrams(corpus_df, layout, pass_idx)
            )
            # Leave-one-out can prune singletons: their count is 0 once their own document is excluded.
            count_table = _build_count_table(
                corpus_ngrams, layout, least=2 if leave_one_out else 1
            )
            lookups.append(
                write_staging_table(
                    _join_counts(doc_ngrams, count_table, layout),
                    scratch / f"found-{pass_idx}",
                )
            )
        lookups = reduce(DataFrame.union, lookups)
        scores = materialize(
            _score_blocks(
                doc_df, lookups, order, backoff, n_corpus_words, leave_one_out
            )
        )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


def _encode_blocks(documents: DataFrame) -> DataFrame:
    """Return one row per block of documents, dictionary-encoded with a per-block hashed vocabulary."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit=BLOCK_BYTES):
            words = split_words(batch["text"])
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "n_words": [len(words.codes)],
                    "per_text": [words.per_text.tobytes()],
                    "vocabulary": [casefold_hashes(words.spellings).tobytes()],
                    "codes": [words.codes.tobytes()],
                }
            )

    blocks = select_id_and_text(documents).mapInArrow(encode_batches, _BLOCKS_SCHEMA)
    return blocks.withColumn("block", monotonically_increasing_id())


def _hash_block_ngrams(
    block: pa.RecordBatch | pa.Table, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams ending at each word (order x words), with a mask of those within one document."""
    vocabulary, _ = unpack_runs(block["vocabulary"], np.uint64)
    hashes = vocabulary[unpack_runs(block["codes"], np.int32)[0]]
    positions = run_ranges(0, unpack_runs(block["per_text"], np.int64)[0])
    ngrams = np.stack([window_hashes(hashes, length) for length in range(1, order + 1)])
    return ngrams, positions >= np.arange(order)[:, None]


def _explode_ngrams(
    blocks: DataFrame, layout: _BucketLayout, pass_idx: int
) -> DataFrame:
    """Return each block's distinct n-grams and their counts, for the buckets in one pass."""
    start_bucket, end_bucket = (
        layout.buckets * i // layout.passes for i in (pass_idx, pass_idx + 1)
    )

    def get_bucket_ids(ngrams: np.ndarray) -> np.ndarray:
        """Range-partition the hashes, so that sorting by hash also sorts by bucket."""
        return ((ngrams >> 32) * layout.buckets >> 32).view(np.int64)

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            ngrams, is_valid = _hash_block_ngrams(block, layout.order)
            buckets = get_bucket_ids(ngrams)
            in_pass = is_valid & (buckets >= start_bucket) & (buckets < end_bucket)
            distinct_ngrams, counts = np.unique(ngrams[in_pass], return_counts=True)
            buckets, sizes = np.unique(
                get_bucket_ids(distinct_ngrams), return_counts=True
            )
            yield pa.record_batch(
                {
                    "bucket": buckets,
                    "block": pa.repeat(block["block"][0], len(buckets)),
                    "grams": pack_runs(distinct_ngrams, sizes),
                    "counts": _pack_counts(counts, sizes),
                }
            )

    ngrams_df = blocks.drop("doc_ids").mapInArrow(explode_batches, _NGRAMS_SCHEMA)
    return ngrams_df.withColumn("lane", pmod(xxhash64("block"), lit(layout.lanes)))


def _build_count_table(
    ngrams_df: DataFrame, layout: _BucketLayout, least: int
) -> DataFrame:
    """Return one row per bucket with the sorted n-grams seen ``least`` or more times, and their counts."""

    def make_aggregator(least: int):
        def sum_counts(group: pa.Table) -> pa.Table:
            codes, ngrams = pd.factorize(unpack_runs(group["grams"], np.uint64)[0])
            totals = np.bincount(codes, _unpack_counts(group["counts"])).astype(
                np.int64
            )
            frequent_idx = np.flatnonzero(totals >= least)
            frequent_idx, size = frequent_idx[
                np.argsort(ngrams[frequent_idx])
            ], np.array([len(frequent_idx)])
            return pa.table(
                {
                    "bucket": group["bucket"][:1],
                    "grams": pack_runs(ngrams[frequent_idx], size),
                    "counts": _pack_counts(totals[frequent_idx], size),
                }
            )

        return sum_counts

    by_lane = ngrams_df.groupBy("bucket", "lane")
    if layout.lanes == 1:
        return by_lane.applyInArrow(make_aggregator(least), _COUNTS_SCHEMA)
    partial_counts = by_lane.applyInArrow(make_aggregator(1), _COUNTS_SCHEMA)
    return partial_counts.groupBy("bucket").applyInArrow(
        make_aggregator(least), _COUNTS_SCHEMA
    )


def _join_counts(
    ngrams_df: DataFrame, count_table: DataFrame, layout: _BucketLayout
) -> DataFrame:
    """Look up the n-gram counts for each block and bucket, using 0 for n-grams not in the table."""

    def lookup_counts(queries: pa.Table, entries: pa.Table) -> pa.Table:
        ngrams, sizes = unpack_runs(queries["grams"], np.uint64)
        indices = pd.Index(unpack_runs(entries["grams"], np.uint64)[0]).get_indexer(
            ngrams
        )
        counts = np.append(_unpack_counts(entries["counts"]), 0)[indices]
        return queries.select(["block", "bucket"]).append_column(
            "found", _pack_counts(counts, sizes)
        )

    lanes = explode(sequence(lit(0).cast("long"), lit(layout.lanes - 1)))
    grouped = (
        df.groupBy("bucket", "lane")
        for df in (ngrams_df, count_table.withColumn("lane", lanes))
    )
    return (
        next(grouped)
        .cogroup(*grouped)
        .applyInArrow(lookup_counts, "block long, bucket long, found binary")
    )


def _score_blocks(
    blocks: DataFrame,
    lookups: DataFrame,
    order: int,
    backoff: float,
    n_corpus_words: int,
    leave_one_out: bool,
) -> DataFrame:
    def score_block(block: pa.Table, block_lookups: pa.Table) -> pa.Table:
        doc_lengths, _ = unpack_runs(block["per_text"], np.int64)
        ngrams, is_valid = _hash_block_ngrams(block, order)
        ranks = np.unique(ngrams[is_valid], return_inverse=True)[1]
        corpus_counts = _unpack_counts(block_lookups.sort_by("bucket")["found"])[ranks]
        doc_idx = run_ids(doc_lengths)
        corpus_sizes = np.full(len(doc_idx), n_corpus_words)
        if leave_one_out:
            ranks *= len(doc_lengths)
            doc_ngram_codes = pd.factorize(
                ranks + np.broadcast_to(doc_idx, is_valid.shape)[is_valid]
            )[0]
            corpus_counts -= np.bincount(doc_ngram_codes)[doc_ngram_codes]
            corpus_sizes -= doc_lengths[doc_idx]
        counts = np.zeros(is_valid.shape)
        counts[is_valid] = corpus_counts

        match_lengths, ratios = _find_longest_matches(
            counts, np.maximum(corpus_sizes, 1)
        )
        n_backoffs = is_valid.sum(axis=0) - match_lengths
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "n_words": doc_lengths,
                "n_backed_off": run_sums(n_backoffs > 0, doc_lengths, np.int64),
                "n_unseen": run_sums(match_lengths == 0, doc_lengths, np.int64),
                "log10_score": run_sums(
                    np.log10(ratios) + n_backoffs * np.log10(backoff), doc_lengths
                ),
            }
        )

    return (
        blocks.groupBy("block")
        .cogroup(lookups.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )


def _find_longest_matches(
    counts: np.ndarray, corpus_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and relative frequency of the longest observed n-gram ending at each word."""
    match_lengths = np.zeros(len(corpus_sizes), int)
    ratios = 1 / corpus_sizes
    context_counts = corpus_sizes
    for length, ngram_counts in enumerate(counts, 1):
        is_seen = (ngram_counts > 0) & (context_counts >= ngram_counts)
        np.divide(ngram_counts, context_counts, out=ratios, where=is_seen)
        match_lengths[is_seen] = length
        context_counts = np.roll(ngram_counts, 1)
    return match_lengths, ratios


def _pack_counts(counts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode runs of counts as LEB128 varints: seven data bits per byte plus a continuation bit."""
    widths = np.ones(len(counts), np.int64)
    for shift in range(7, int(counts.max(initial=0)).bit_length(), 7):
        widths += counts >> shift > 0
    shifted = np.repeat(counts, widths) >> 7 * run_ranges(0, widths)
    varint_bytes = shifted.astype(np.uint8) & 127 | (shifted > 127).view(np.uint8) << 7
    return pack_runs(varint_bytes, run_sums(widths, sizes))


def _unpack_counts(packed: pa.ChunkedArray) -> np.ndarray:
    varint_bytes, _ = unpack_runs(packed, np.uint8)
    widths = np.diff(np.flatnonzero(varint_bytes < 128), prepend=-1)
    return run_sums(
        (varint_bytes & 127).astype(np.int64) << 7 * run_ranges(0, widths), widths
    )
