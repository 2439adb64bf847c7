import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfprice.llm.jobs import plan_sequences, resolve_tokenizer_path
from shelfprice.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    minimum_slack_patterns,
    assign_to_sequences,
    tokenize_and_chunk,
)
from shelfprice.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

TOKENIZER = "byte_bpe_50k.json"
HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=5)


def split_into_chunks(ids, capacity):
    ends = range(len(ids), 0, -capacity)[::-1]
    return [(max(end - capacity, 0), ids[max(end - capacity, 0) : end]) for end in ends]


def sequence_sizes(assignments):
    """Return the size of each sequence, asserting that its chunks are contiguous from offset 0."""
    sizes = Counter()
    for row in sorted(assignments, key=lambda row: row.offset):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    return list(sizes.values())


@settings(max_examples=150, deadline=None)
@given(HISTOGRAMS, st.integers(0, 70))
def test_subset_sum_is_optimal(available, capacity):
    selected = solve_subset_sum(available, capacity)
    choices = (range(0, length * n + 1, length) for length, n in available.items())
    best_total = max(
        total for total in map(sum, itertools.product(*choices)) if total <= capacity
    )
    assert all(count <= available[length] for length, count in selected.items())
    assert sum(length * count for length, count in selected.items()) == best_total


@given(HISTOGRAMS)
def test_patterns_use_every_chunk_exactly_once(histogram):
    used = Counter()
    for pattern, repeats in minimum_slack_patterns(histogram, 30):
        assert sum(length * count for length, count in pattern.items()) <= 30
        used.update({length: count * repeats for length, count in pattern.items()})
    assert used == Counter(histogram)


def test_packs_tighter_than_first_fit_decreasing():
    large_count = 10**12
    patterns = minimum_slack_patterns(
        {51: large_count, 40: large_count, 30: 3 * large_count, 19: large_count}, 100
    )
    assert list(patterns) == [
        ({51: 1, 30: 1, 19: 1}, large_count),
        ({40: 1, 30: 2}, large_count),
    ]


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = list(
        enumerate(
            EDGE_CASE_TEXTS
            + [generate_text(n, n) for n in range(60)]
            + ["the same"] * 90
        )
    )
    rows += [rows[4], (None, "no id")]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    assignments = assign_to_sequences(
        tokenize_and_chunk(documents_df, resolve_tokenizer_path(TOKENIZER), 0, 64), 64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(assignments).collect()
    }
    unpacked_chunks = Counter()
    for row in (assignments := assignments.collect()):
        sequence = sequences[row.sequence_id]
        ids = np.frombuffer(sequence.ids, "<u4")[row.offset :][: row.length]
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
        unpacked_chunks[row.doc_id, row.piece, row.start, *ids.tolist()] += 1

    ids = reference_token_ids(TOKENIZER, [text for _, text in rows], 0)
    assert max(sequence_sizes(assignments)) == 64
    assert unpacked_chunks == Counter(
        (doc_id, chunk_index, start, *chunk)
        for (doc_id, _), doc_tokens in zip(rows, ids, strict=True)
        for chunk_index, (start, chunk) in enumerate(split_into_chunks(doc_tokens, 64))
    )


def test_assignments_are_independent_of_partitioning_and_extra_columns(spark):
    rows = [(n, 0, n % 7 + 1, "x", "x", "x", "x") for n in range(300)]
    extra_columns = "rank string, slot string, offset string, `a.b` string"
    chunks_df = create_small_table(
        spark, rows, f"doc_id long, piece int, length long, {extra_columns}"
    )
    single_partition, multi_partition = (
        sorted(assign_to_sequences(chunks_df.repartition(n), 10).collect())
        for n in (1, 5)
    )
    assert single_partition == multi_partition and {
        (row.rank, row.slot, row["a.b"]) for row in single_partition
    } == {("x", "x", "x")}
    with pytest.raises(ValueError, match="no length from 1 to 6"):
        assign_to_sequences(chunks_df, 6)


def test_handles_empty_input(spark):
    chunks_df = tokenize_and_chunk(
        create_documents_df(spark, []), resolve_tokenizer_path(TOKENIZER), 0
    )
    assert assign_to_sequences(chunks_df).collect() == []


def test_sample_documents_pack_into_near_minimal_sequence_count(spark, small_dir):
    rows = read_rows(small_dir, "documents")
    ids = reference_token_ids(TOKENIZER, [row["text"] for row in rows], 0)
    assignments = plan_sequences(spark, small_dir).collect()
    assert sorted(row[:5] for row in assignments) == sorted(
        (
            row["doc_id"],
            chunk_index,
            start,
            len(chunk),
            zlib.crc32(np.array(chunk, "<u4")),
        )
        for row, doc_tokens in zip(rows, ids, strict=True)
        for chunk_index, (start, chunk) in enumerate(
            split_into_chunks(doc_tokens, 2048)
        )
    )
    sizes = sequence_sizes(assignments)
    assert max(sizes) == 2048 and len(sizes) <= math.ceil(sum(sizes) / 2048) + 1
