"""Near-duplicate vector detection using cross-polytope LSH, verified by exact cosine similarity."""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfprice.llm.components import connected_components, union_find, relabel
from shelfprice.llm.cross_polytope import CrossPolytopeHash, probes_home_bucket
from shelfprice.llm.tiles import TILE_COLUMNS, assign_tiles
from shelfprice.operators.joins import skew_aware_join
from shelfprice.session import materialize

SIDE_VECTORS = 2048

_CHUNK_ROWS = 256


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-4,
    probes: int = 3,
    bucket_size: int = 512,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other vectors linked
    directly), ``component_id`` (the smallest id in its connected component) and ``kept`` (whether
    ``vec_id`` equals ``component_id``).

    Identical vectors are deduplicated first. Each vector then has one home bucket per hash table and
    probes ``probes - 1`` others. The bucket count targets about ``bucket_size`` indexed vectors per
    bucket, and the table count limits the false negative rate at the threshold to ``miss_rate``;
    more similar pairs are missed far less often. All candidates in a bucket are verified by matrix
    multiplication, with oversized buckets split into tiles. Tasks return link counts and a spanning
    forest, never the pairs themselves.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite value, or
    has no id. Vectors of different lengths are never linked. Duplicate rows count as separate vectors
    and are linked to each other. Other columns are ignored, and empty input returns no rows.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    valid_vector = when(is_valid, vector).alias("vector")
    vectors_df = embeddings.select(col("vec_id").cast("long"), valid_vector)
    distinct_df = materialize(
        vectors_df.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
    )
    n_vectors, dimensions = distinct_df.agg(count("*"), F.max(size("vector"))).first()
    lsh = CrossPolytopeHash.for_recall(
        dimensions or 1, n_vectors / bucket_size, probes, threshold, miss_rate
    )
    tiles = assign_tiles(_assign_buckets(distinct_df, lsh), lit(1 / SIDE_VECTORS))
    matches_df = materialize(_verify_candidates(tiles, lsh, threshold))

    duplicates_df = distinct_df.filter(col("copies") > 1)
    link_counts = matches_df.select("id", "n_links").union(
        duplicates_df.select("id", col("copies") - 1)
    )
    link_counts = materialize(
        link_counts.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    )
    labels = connected_components(
        matches_df.select(col("id").alias("a"), col("root").alias("b"))
    )
    canonical_ids = skew_aware_join(
        vectors_df.select("vec_id", _fingerprint()),
        duplicates_df.select(_fingerprint(), "id"),
        "fingerprint",
    ).select("vec_id", coalesce("id", "vec_id").alias("id"))
    return relabel(
        skew_aware_join(canonical_ids, link_counts, "id"), "id", labels
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        col("id").alias("component_id"),
        col("vec_id").eqNullSafe(col("id")).alias("kept"),
    )


def _fingerprint() -> Column:
    hashes = (xxhash64(lit(name), "vector").alias(name) for name in ("high", "low"))
    return struct(*hashes).alias("fingerprint")


def _assign_buckets(distinct_df: DataFrame, lsh: CrossPolytopeHash) -> DataFrame:
    """Return one row per vector and probed bucket, with ``active`` marking its home buckets."""

    @arrow_udf("array<long>")
    def compute_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), _CHUNK_ROWS):
                chunk = _to_scaled_matrix(vectors[start : start + _CHUNK_ROWS])
                buckets = np.hstack(
                    [lsh.buckets(chunk, table_idx) for table_idx in range(lsh.tables)]
                )
                offsets = np.arange(0, buckets.size + 1, buckets.shape[1], np.int32)
                yield pa.ListArray.from_arrays(offsets, buckets.ravel())

    hashed_df = materialize(
        distinct_df.withColumn("buckets", compute_buckets("vector"))
    )
    exploded_df = hashed_df.select(
        *distinct_df.columns, posexplode("buckets").alias("probe", "group")
    )
    return exploded_df.withColumn("active", col("probe") % lsh.probes == 0).drop(
        "probe"
    )


def _verify_candidates(
    tiles: DataFrame, lsh: CrossPolytopeHash, threshold: float
) -> DataFrame:
    """Return the link count and union-find ``root`` of each linked vector within each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids, copies, active = (
            tile[name].to_numpy() for name in ("id", "copies", "active")
        )
        vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
        table_idx = tile["group"][0].as_py() % lsh.tables
        get_buckets = cache(lambda i: lsh.buckets(vectors, i))
        n_links = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for left, right in _find_similar_pairs(tile, vectors, threshold):
            # A pair can collide in many buckets, so count it only in the first table where it collides.
            # If each vector probes the other's home bucket there, use the home bucket of the smaller id.
            is_mutual = ~active[right] & probes_home_bucket(
                get_buckets(table_idx)[left], get_buckets(table_idx)[right]
            )
            should_count = ~is_mutual | (ids[left] < ids[right])
            for earlier_buckets in map(get_buckets, range(table_idx)):
                left = left[should_count]
                right = right[should_count]
                left_buckets = earlier_buckets[left]
                right_buckets = earlier_buckets[right]
                should_count = ~probes_home_bucket(
                    left_buckets, right_buckets
                ) & ~probes_home_bucket(right_buckets, left_buckets)
            left = left[should_count]
            right = right[should_count]
            np.add.at(n_links, np.append(left, right), copies[np.append(right, left)])
            roots = union_find(roots, left, right)
        return pa.table({"id": ids, "n_links": n_links, "root": ids[roots]}).filter(
            n_links > 0
        )

    return tiles.groupBy(*TILE_COLUMNS).applyInArrow(
        verify_tile, "id long, n_links long, root long"
    )


def _find_similar_pairs(
    tile: pa.Table, vectors: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each similar pair once: an active vector on the tile's first side, any on its second."""
    side, first, second, active = (
        tile[name].to_numpy() for name in ("side", *TILE_COLUMNS[1:], "active")
    )
    left_idx = np.flatnonzero(active & (side == first))
    right_idx = np.flatnonzero(side == second)
    dimensions = tile["vector"].combine_chunks().value_lengths().to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    right_matrix = vectors[right_idx].T
    for start in range(0, len(left_idx), _CHUNK_ROWS):
        chunk_idx = left_idx[start : start + _CHUNK_ROWS]
        cosines = (
            vectors[chunk_idx]
            @ right_matrix
            / np.outer(norms[chunk_idx], norms[right_idx])
        )
        rows, columns = np.nonzero(cosines >= threshold)
        left, right = chunk_idx[rows], right_idx[columns]
        is_redundant = active[right] & (side[left] == side[right]) & (left >= right)
        is_valid = ~is_redundant & (dimensions[left] == dimensions[right])
        if is_valid.any():
            yield left[is_valid], right[is_valid]


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert to a zero-padded float64 matrix, scaling each row by a power of two to avoid overflow."""
    dimensions = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(dimensions), dimensions.max()))
    matrix[np.arange(dimensions.max()) < dimensions[:, None]] = vectors.flatten()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
