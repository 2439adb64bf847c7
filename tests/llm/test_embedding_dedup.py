import math

import numpy as np
import pytest

from shelfprice.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    probes_home_bucket,
)
from shelfprice.llm.embedding_dedup import find_near_duplicate_vectors
from shelfprice.llm.jobs import dedup_embeddings
from shelfprice.sources.tables import create_small_table
from tests.llm.corpus import (
    read_rows,
    reference_connected_components,
    with_conflicting_columns,
)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    vectors, orthogonal = l2_normalize(vectors), rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(ids, vectors):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(ids), dtype=bool
    )
    roots = reference_connected_components(
        ids, np.array(ids)[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids, adjacency.sum(axis=1), strict=True)
    return sorted((n, count, roots[n], roots[n] == n) for n, count in degrees)


def run_embedding_dedup(spark, rows, **kwargs):
    df = create_small_table(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    return (
        find_near_duplicate_vectors(with_conflicting_columns(df), **kwargs)
        .orderBy("vec_id")
        .collect()
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.kron(matrix, [[1, 1], [1, -1]])
    assert (hadamard_transform(np.eye(16)) == matrix).all()


@pytest.mark.parametrize("buckets", [1, 10**6])
def test_recall_at_threshold_holds_for_any_bucket_count(buckets):
    rng = np.random.default_rng(1)
    family = CrossPolytopeHash.for_recall(48, buckets, 3, 0.9, 0.01)
    vectors = rng.standard_normal((2000, 48))
    neighbours = make_vectors_at_cosine(rng, vectors, 0.9)
    collided = False
    for table in range(family.tables):
        a = family.buckets(vectors, table)
        b = family.buckets(neighbours, table)
        collided |= probes_home_bucket(a, b) | probes_home_bucket(b, a)
    assert collided.mean() > 0.98
    assert (
        family.tables < CrossPolytopeHash.for_recall(48, buckets, 1, 0.9, 0.01).tables
    )


@pytest.mark.parametrize("bucket_size", [512, 1])
def test_matches_brute_force_on_neighbours_duplicates_and_dense_cluster(
    spark, monkeypatch, bucket_size
):
    monkeypatch.setattr("shelfprice.llm.embedding_dedup.SIDE_VECTORS", 40)
    rng = np.random.default_rng(2)
    base = rng.standard_normal((100, 64))
    chain = [base[0]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.93))
    above_threshold = 5 * make_vectors_at_cosine(rng, base[:40], 0.9001)
    below_threshold = make_vectors_at_cosine(rng, base[40:80], 0.8999)
    cluster = make_vectors_at_cosine(rng, np.tile(base[99], (200, 1)), 0.95)
    vectors = np.vstack(
        [
            base,
            chain,
            above_threshold,
            below_threshold,
            cluster,
            cluster[:3],
            np.tile(base[1], (30, 1)),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    result = run_embedding_dedup(
        spark, list(zip(ids, vectors.tolist(), strict=True)), bucket_size=bucket_size
    )
    assert result == brute_force_dedup(ids, vectors)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(None, [1.0, 2.0]), *enumerate(invalid_vectors)]
    rows += [(20, [1e300, 2e300]), (21, [1e-300, 2e-300]), (22, [1.0, 2.0, 0.0])]
    rows += [(23, [-1.0, 0.0])] * 2
    assert run_embedding_dedup(spark, rows) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(12)),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        *[(23, 1, 23, True)] * 2,
    ]
    assert run_embedding_dedup(spark, []) == []


def test_sample_embeddings_match_brute_force(spark, small_dir):
    rows = read_rows(small_dir, "embeddings")
    ids, vectors = ([row[name] for row in rows] for name in ("vec_id", "embedding"))
    expected = brute_force_dedup(ids, np.array(vectors))
    assert sorted(dedup_embeddings(spark, small_dir).collect()) == expected
