"""Pack documents into training sequences using the minimum bin slack heuristic.

Chunks of equal length are interchangeable, so packing is planned on the histogram of chunk lengths,
whose size depends on the sequence capacity rather than the corpus size. The plan is global: any two
chunks can share a sequence, regardless of which partitions they are in.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    struct,
    when,
    xxhash64,
)

from shelfprice.llm.arrays import pack_runs, run_ids, run_ranges
from shelfprice.llm.numbering import with_group_rank
from shelfprice.llm.staging import write_staging_table
from shelfprice.llm.tokenizing import broadcast_encoder
from shelfprice.llm.words import SLICE_BYTES, select_id_and_text, slice_batches
from shelfprice.operators.joins import make_unique_column_name
from shelfprice.sources.location import resolve_job_folder
from shelfprice.sources.tables import create_small_table

_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, times long, sequence long, offset long"


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, with ``pieces[length]`` chunks of each length."""

    pieces: dict[int, int]
    repeats: int


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id`` and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Only a document's
    first chunk can be shorter than ``capacity``. A null or empty text yields just ``eos_id``. Each
    row is a separate document, even with a null or duplicate ``doc_id``. Other columns are ignored.
    """
    encoder_factory = broadcast_encoder(documents.sparkSession, tokenizer_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_factory()
        for batch in slice_batches(batches, limit=2 * SLICE_BYTES):
            token_ids, token_counts = encoder.encode(batch["text"], eos_id)
            chunk_counts = -(-token_counts // capacity)
            doc_idx = run_ids(chunk_counts)
            chunk_idx = run_ranges(0, chunk_counts)
            ends = (
                token_counts[doc_idx]
                - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": pack_runs(token_ids, lengths),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(documents).mapInArrow(chunk_batches, schema)


def assign_to_sequences(chunks_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    ``chunks_df`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other
    columns are carried through one shuffle; existing ``sequence_id`` and ``offset`` columns are
    overwritten. Chunks of equal length are assigned in order of a hash of their id, so results are
    deterministic. Duplicate rows are assigned separately, and empty input returns no rows.
    """
    # Stage as a columnar table so the planning passes can skip reading the token ids.
    chunks_df = write_staging_table(
        chunks_df.drop("sequence_id", "offset"),
        resolve_job_folder(chunks_df.sparkSession, None),
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    rank_col = make_unique_column_name("rank", chunks_df)
    slot_col = make_unique_column_name("slot", chunks_df)
    ranked_df = with_group_rank(
        chunks_df, rank_col, "length", xxhash64("doc_id", "piece")
    )
    slot_rows = list(_generate_slots(minimum_slack_patterns(histogram, capacity)))
    slots_df = create_small_table(
        chunks_df.sparkSession, slot_rows, _SLOTS_SCHEMA
    ).select(struct("*").alias(slot_col))
    slot = col(slot_col)
    rank_in_slot = col(rank_col) - slot["first_rank"]
    join_condition = (
        (col("length") == slot["length"])
        & (rank_in_slot >= 0)
        & (col(rank_col) < slot["end_rank"])
    )
    return ranked_df.join(broadcast(slots_df), join_condition).select(
        *(col("`" + name.replace("`", "``") + "`") for name in chunks_df.columns),
        (slot["sequence"] + floor(rank_in_slot / slot["times"])).alias("sequence_id"),
        (slot["offset"] + rank_in_slot % slot["times"] * slot["length"]).alias(
            "offset"
        ),
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    grouped_df = assigned_df.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return grouped_df.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns, filling each sequence as much as the remaining chunks allow.

    Following Fleszar and Hindi, each sequence starts with the longest remaining chunk so that
    hard-to-fit chunks are not all left until last. A pattern stays optimal until too few chunks of
    one of its lengths remain, so it is applied as many times as possible in a single step.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        chunk_counts = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        chunk_counts[longest] = chunk_counts.get(longest, 0) + 1
        repeats = min(
            remaining[length] // count for length, count in chunk_counts.items()
        )
        for length, count in chunk_counts.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                del remaining[length]
        yield PackingPattern(chunk_counts, repeats)


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> dict[int, int]:
    """Return the chunk counts per length whose total is closest to ``capacity`` without exceeding it.

    Bit ``s`` of ``reachable`` is set if a subset of the chunks seen so far sums to ``s``. Lengths
    are tried in the given order, and later ones are used only if earlier ones are not enough.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        if reachable >> capacity:
            break
        # Binary splitting: groups of 1, 2, 4, ... chunks can be combined to form any count.
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size

    selected, total = {}, reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] = selected.get(length, 0) + group_size
            total -= length * group_size
    return selected


def _generate_slots(patterns: Iterator[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per pattern and length, with the range of chunk ranks assigned to it."""
    next_rank, sequence_id = {}, 0
    for chunk_counts, repeats in patterns:
        offset = 0
        for length, count in sorted(chunk_counts.items(), reverse=True):
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + repeats * count
            yield length, first_rank, next_rank[length], count, sequence_id, offset
            offset += length * count
        sequence_id += repeats
