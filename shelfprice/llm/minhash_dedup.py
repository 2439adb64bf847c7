"""Near-duplicate detection using LSH banding of DartMinHash signatures and exact verification.

Exact duplicates are collapsed first. Remaining documents that share an LSH bucket (a band hash) are
candidates. A bucket can hold millions of documents, so candidate pairs are never enumerated.
Instead, candidates are verified in two passes:

1. Each document is compared with the lowest-id document it shares a bucket with. This connects most
   of a near-duplicate cluster in linear time.
2. If a bucket still spans several connected components, documents outside the largest are compared
   with the whole bucket. Every candidate pair is therefore either connected or compared.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from shelfprice.llm.arrays import pack_runs, run_ids, run_sums, mix64
from shelfprice.llm.components import connected_components, union_find, relabel
from shelfprice.llm.dart_minhash import (
    WeightedShingles,
    compute_signatures,
    build_weighted_shingles,
)
from shelfprice.llm.staging import write_staging_table
from shelfprice.llm.tiles import TILE_COLUMNS, assign_tiles
from shelfprice.llm.words import select_id_and_text, slice_batches
from shelfprice.operators.joins import broadcast_if_small, skew_aware_join
from shelfprice.session import materialize
from shelfprice.sources.location import scratch_folder

# Approximate document and shingle limits for one side of a tile; whichever is hit first applies.
SIDE_DOCUMENTS = 512
SHINGLES_PER_TILE_SIDE = 400_000

# Compute signatures in batches small enough for their darts to fit in the CPU cache.
_SKETCH_BATCH_BYTES = 512 << 10
_SKETCH_BATCH_TEXTS = 512
_CHUNK_CELLS = 2048


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 6,
) -> DataFrame:
    """Cluster documents connected by a weighted Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``class_id`` (the minimum id in the cluster) and ``kept`` (whether the two
    are equal) for each row. Similarity is computed over the full text's shingles of
    ``shingle_words`` words, weighted by frequency and ignoring case and whitespace. Every match is
    verified exactly. With the default bands, the false negative rate at similarity 0.8 is one pair
    in 17,000.

    A text shorter than one shingle matches only texts with the same words, so null, empty and blank
    texts form one cluster. Rows with the same ``doc_id`` are treated as one document and get the
    same result. A row with a null ``doc_id`` matches nothing and is kept, with a null ``class_id``.
    Other columns are ignored, and empty input returns no rows.
    """
    texts_df = select_id_and_text(documents)
    with scratch_folder(documents.sparkSession) as scratch_dir:
        sketches_df = write_staging_table(
            _compute_sketches(texts_df, shingle_words, bands, band_size),
            scratch_dir / "sketches",
        )
        sketches_df = _with_canonical_ids(sketches_df)
        canonical_df = sketches_df.where(col("doc_id") == col("original"))
        collisions_df = write_staging_table(
            _find_band_collisions(canonical_df), scratch_dir / "members"
        )
        candidate_ids_df = broadcast_if_small(
            materialize(collisions_df.select("id").distinct())
        )
        candidates_df = texts_df.withColumnRenamed("doc_id", "id").join(
            candidate_ids_df, "id", "semi"
        )
        candidates_df = write_staging_table(candidates_df, scratch_dir / "candidates")

        def find_edges(groups_df: DataFrame) -> DataFrame:
            return _verify_candidates(
                materialize(groups_df), candidates_df, threshold, shingle_words
            )

        labels_df = connected_components(
            find_edges(_group_by_leader(collisions_df)).union(
                _link_duplicate_ids(sketches_df)
            )
        )
        labels_df = connected_components(
            find_edges(_find_unmerged_groups(collisions_df, labels_df)), known=labels_df
        )
        clusters_df = sketches_df.select("doc_id", col("original").alias("class_id"))
        clusters_df = materialize(relabel(clusters_df, "class_id", labels_df))
    return clusters_df.select(
        "doc_id", "class_id", col("doc_id").eqNullSafe(col("class_id")).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by ``cluster_near_duplicates``."""
    clusters_df = cluster_near_duplicates(documents, **options).dropna(subset="doc_id")
    id_counts_df = clusters_df.groupBy("doc_id", "kept").count()
    duplicates_df = materialize(id_counts_df.where(~col("kept") | (col("count") > 1)))
    join_condition = documents["doc_id"] == duplicates_df["doc_id"]
    unique_df = documents.join(
        broadcast_if_small(duplicates_df), join_condition, "anti"
    )
    if duplicates_df.where("kept").isEmpty():
        return unique_df
    repeated_df = documents.join(
        broadcast_if_small(duplicates_df.where("kept")), join_condition, "semi"
    )
    return unique_df.union(repeated_df.dropDuplicates(["doc_id"]))


def _compute_sketches(
    texts_df: DataFrame, shingle_words: int, bands: int, band_size: int
) -> DataFrame:
    """Compute each document's shingle count, 128-bit shingle fingerprint and band hashes."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small_batches = (
            b[i : i + _SKETCH_BATCH_TEXTS]
            for b in batches
            for i in range(0, len(b), _SKETCH_BATCH_TEXTS)
        )
        for batch in slice_batches(small_batches, limit=_SKETCH_BATCH_BYTES):
            cells, shingle_counts = shingles = build_weighted_shingles(
                batch["text"], shingle_words
            )
            fingerprints = run_sums(np.stack([cells, mix64(cells)]), shingle_counts).T
            signature_bands = compute_signatures(shingles, bands * band_size).reshape(
                -1, band_size
            )
            band_hashes = mix64(signature_bands).sum(axis=1).view(np.int64)
            offsets = np.arange(0, len(band_hashes) + 1, bands, np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_counts,
                    "fingerprint": pack_runs(
                        fingerprints.ravel(), np.full(len(batch), 2)
                    ),
                    "bands": pa.ListArray.from_arrays(offsets, band_hashes),
                }
            )

    schema = "doc_id long, n_shingles long, fingerprint binary, bands array<long>"
    return texts_df.mapInArrow(sketch_batches, schema)


def _with_canonical_ids(sketches_df: DataFrame) -> DataFrame:
    """Add ``original``, the minimum id among documents with identical shingles."""
    id_ranges_df = sketches_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    duplicates_df = materialize(
        id_ranges_df.where(col("original") < col("last")).drop("last")
    )
    canonical_id = when(col("doc_id").isNotNull(), coalesce("original", "doc_id"))
    return skew_aware_join(sketches_df, duplicates_df, "fingerprint").withColumn(
        "original", canonical_id
    )


def _link_duplicate_ids(sketches_df: DataFrame) -> DataFrame:
    """Return edges between the canonical ids of rows with the same id but different texts."""
    id_ranges_df = sketches_df.groupBy("doc_id").agg(
        F.min("original").alias("a"), F.max("original").alias("last")
    )
    conflicts_df = materialize(id_ranges_df.where(col("a") < col("last")).drop("last"))
    return skew_aware_join(sketches_df, conflicts_df, "doc_id", "inner").select(
        "a", col("original").alias("b")
    )


def _find_band_collisions(sketches_df: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with each bucket's minimum id as ``leader``."""
    exploded_df = sketches_df.select(
        explode("bands").alias("band"), col("doc_id").alias("id"), "n_shingles"
    )
    buckets_df = exploded_df.groupBy("band").agg(
        F.min("id").alias("leader"), count("*").alias("size")
    )
    shared_buckets_df = materialize(buckets_df.where(col("size") > 1).drop("size"))
    return skew_aware_join(exploded_df, shared_buckets_df, "band", "inner")


def _group_by_leader(collisions_df: DataFrame) -> DataFrame:
    assignments_df = collisions_df.groupBy("id").agg(
        F.min("leader").alias("group"), F.max("n_shingles").alias("n_shingles")
    )
    followers_df = assignments_df.where(col("id") != col("group"))
    leaders_df = assignments_df.join(
        followers_df.select(col("group").alias("id")).distinct(), "id"
    )
    groups_df = followers_df.unionByName(leaders_df.withColumn("group", col("id")))
    return groups_df.withColumns(
        {"component": col("id"), "active": col("id") == col("group")}
    )


def _find_unmerged_groups(collisions_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, grouped by each bucket's largest component."""
    labelled_df = relabel(
        collisions_df.withColumn("component", col("id")), "component", labels_df
    )
    sizes_df = labelled_df.groupBy("band", "component").count()
    largest_component = F.min(struct(-col("count"), "component"))["component"]
    buckets_df = sizes_df.groupBy("band").agg(
        largest_component.alias("group"), count("*").alias("components")
    )
    unmerged_df = materialize(
        buckets_df.where(col("components") > 1).drop("components")
    )
    groups_df = skew_aware_join(labelled_df, unmerged_df, "band", "inner").select(
        "group", "id", "component", "n_shingles"
    )
    return groups_df.distinct().withColumn("active", col("component") != col("group"))


def _verify_candidates(
    groups_df: DataFrame, texts_df: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return edges between components, from a spanning forest of each tile's similarity graph."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        shingles = build_weighted_shingles(tile["text"].combine_chunks(), shingle_words)
        intersection = _intersection_weights(shingles)
        union = shingles.per_text[:, None] + shingles.per_text - intersection
        roots = union_find(
            np.arange(len(tile)), *np.nonzero(intersection / union >= threshold)
        )
        components = tile["component"].to_numpy()
        edges = np.unique(np.stack([components[roots], components]), axis=1)
        return pa.table({"a": edges[0], "b": edges[1]}).filter(edges[0] != edges[1])

    load = greatest(col("n_shingles") / SHINGLES_PER_TILE_SIDE, lit(1 / SIDE_DOCUMENTS))
    tiles_df = (
        assign_tiles(groups_df, load)
        .join(texts_df, "id")
        .select(*TILE_COLUMNS, "component", "text")
    )
    return tiles_df.groupBy(*TILE_COLUMNS).applyInArrow(verify_tile, "a long, b long")


def _intersection_weights(shingles: WeightedShingles) -> np.ndarray:
    """Count the cells shared by each pair of texts (texts x texts). Only valid off the diagonal."""
    codes = pd.factorize(shingles.cells)[0]
    is_shared = np.bincount(codes) > 1
    shared_idx = np.flatnonzero(is_shared[codes])
    shared_idx = shared_idx[np.argsort(codes[shared_idx])]
    rows = run_ids(shingles.per_text)[shared_idx]
    columns = np.cumsum(is_shared)[codes[shared_idx]] - 1

    n_texts = len(shingles.per_text)
    intersection = np.zeros((n_texts, n_texts))
    for start in range(0, is_shared.sum(), _CHUNK_CELLS):
        chunk = slice(*np.searchsorted(columns, [start, start + _CHUNK_CELLS]))
        text_idx, local_rows = np.unique(rows[chunk], return_inverse=True)
        incidence = np.zeros((len(text_idx), _CHUNK_CELLS), np.float32)
        incidence[local_rows, columns[chunk] - start] = 1
        intersection[np.ix_(text_idx, text_idx)] += incidence @ incidence.T
    return intersection
