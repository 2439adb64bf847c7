import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

from shelfprice.llm.dart_minhash import compute_signatures, build_weighted_shingles
from shelfprice.llm.jobs import dedup_documents
from shelfprice.llm.minhash_dedup import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_rows,
    reference_connected_components,
    with_conflicting_columns,
    split_words,
)


def count_shingles(text, width=5):
    words = [word.lower() for word in split_words(text)]
    return Counter(
        tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))
    )


def jaccard_similarity(a, b):
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection / (a.total() + b.total() - intersection)


def brute_force_dedup(texts: dict):
    shingles = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    pairs = itertools.combinations(shingles, 2)
    edges = [
        (a, b) for a, b in pairs if jaccard_similarity(shingles[a], shingles[b]) >= 0.8
    ]
    roots = reference_connected_components(shingles, edges)
    return sorted((doc_id, root, doc_id == root) for doc_id, root in roots.items())


def perturb_text(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "texts",
    [
        ["a a a a b", "a b b b b"],
        ["a " * 900 + "b", "a " * 300 + "b"],
        [generate_text(1, 4000), generate_text(1, 3000) + " " + generate_text(2, 200)],
        ["one", "other"],
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(texts):
    a, b = compute_signatures(build_weighted_shingles(pa.array(texts), 1), 4000)
    expected = jaccard_similarity(*(count_shingles(text, 1) for text in texts))
    assert (a == b).mean() == pytest.approx(expected, abs=0.03)
    assert (
        a
        == compute_signatures(build_weighted_shingles(pa.array(texts[:1]), 1), 4000)[0]
    ).all()


def test_synthetic_clusters_match_brute_force_with_small_tiles(spark, monkeypatch):
    monkeypatch.setattr("shelfprice.llm.minhash_dedup.SIDE_DOCUMENTS", 10)
    chain = itertools.accumulate(
        range(12), lambda t, n: perturb_text(t, n, 3), initial=generate_text(1, 200)
    )
    dense_cluster = [perturb_text(generate_text(2, 150), n, n % 6) for n in range(120)]
    shared_prefix = [
        f"{generate_text(3, 60)} {generate_text(n, n % 30)}" for n in range(100, 160)
    ]
    near_threshold = [
        generate_text(4, 104),
        generate_text(4, 84),
        generate_text(5, 104),
        generate_text(5, 83),
    ]
    long_texts = [
        generate_text(6, 60_000),
        perturb_text(generate_text(6, 60_000), 1, 500).upper(),
        generate_text(6, 30_000),
    ]
    texts = [
        *chain,
        *dense_cluster,
        *shared_prefix,
        *near_threshold,
        *long_texts,
        *EDGE_CASE_TEXTS,
    ]
    texts += ["ONE", "again and " * 9]
    random.Random(0).shuffle(texts)
    clusters_df = cluster_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, texts))
    )
    assert sorted(clusters_df.collect()) == brute_force_dedup(dict(enumerate(texts)))


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (5, text),
        (5, text),
        (8, perturb_text(text, 1, 1)),
        (8, text),
        (9, other_text),
        (None, other_text),
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        5,
        9,
    ]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_sample_documents_match_brute_force_without_broadcast(
    spark, tiny_dir, nothing_fits_broadcast
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(tiny_dir, "documents")}
    assert sorted(dedup_documents(spark, tiny_dir).collect()) == brute_force_dedup(
        texts
    )


def test_rows_with_same_id_share_cluster_when_duplicating_different_documents(spark):
    text_a, text_b, text_c = (generate_text(seed, 80) for seed in range(3))
    documents_df = create_documents_df(
        spark, [(1, text_a), (2, text_b), (3, text_c), (7, text_a), (7, text_b)]
    )
    assert sorted(cluster_near_duplicates(documents_df).collect()) == [
        (1, 1, True),
        (2, 1, False),
        (3, 3, True),
        (7, 1, False),
        (7, 1, False),
    ]
