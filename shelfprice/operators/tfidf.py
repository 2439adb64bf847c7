"""Term statistics, size-limited vocabularies and TF-IDF weights.

Documents are a column of word arrays, for word n-grams, or of strings, for character n-grams.
Fitting shuffles once, after map-side aggregation of the counts, so a term that occurs in every
document costs no more than a rare one. Applying a vocabulary needs no shuffle and works on streams.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, lit, log

from shelfprice.functions.matrices import SparseRows
from shelfprice.functions.ngrams import count_pairs, find_ngrams

# Upper limit on vocabulary size, since it is collected to the driver and sent to every task.
MAX_VOCABULARY_SIZE = 1_000_000

# Bytes of documents processed per chunk; working memory is about 200 times this.
_CHUNK_BYTES = 1 << 19

# A task buffers about this many per-chunk term counts before merging and emitting them to Spark.
_COUNT_MERGE_THRESHOLD = 1 << 19


@dataclass(frozen=True)
class TermRules:
    """The n-gram range and term selection criteria for a vocabulary.

    Of the terms in at least ``min_docs`` and at most ``max_doc_share`` of the documents, the
    ``max_terms`` with the most occurrences are kept. Ties are broken by code point order.
    """

    max_terms: int
    shortest: int = 1
    longest: int = 1
    min_docs: int = 1
    max_doc_share: float = 1.0

    def __post_init__(self) -> None:
        if not 0 < self.max_terms <= MAX_VOCABULARY_SIZE:
            raise ValueError(f"max_terms must be between 1 and {MAX_VOCABULARY_SIZE}")


@dataclass(frozen=True)
class Vocabulary:
    """Terms and their IDF weights. A term's index in ``terms`` is its matrix column index."""

    rules: TermRules
    terms: list[str]
    idf: list[float]

    @classmethod
    def from_table(cls, config: TermRules, table: pa.Table) -> "Vocabulary":
        return cls(config, table["term"].to_pylist(), table["idf"].to_pylist())

    def weigh(self, documents: pa.Array) -> Iterator[SparseRows]:
        """Yield the L2-normalized TF-IDF rows of a batch in consecutive chunks."""
        terms = pa.array(self.terms, pa.string())
        idf = np.array(self.idf)
        for chunk_slice in _get_chunk_slices(documents):
            chunk = documents[chunk_slice]
            ngrams = find_ngrams(chunk, self.rules.shortest, self.rules.longest)
            columns = (
                pc.index_in(ngrams.terms, terms)
                .fill_null(-1)
                .to_numpy()[ngrams.term_ids]
            )
            in_vocabulary = columns >= 0
            # Entries are summed in column order, so a row is bitwise identical in any batch.
            rows, columns, counts = count_pairs(
                ngrams.rows[in_vocabulary], columns[in_vocabulary]
            )
            weights = counts * idf[columns]
            weights /= np.sqrt(np.bincount(rows, weights * weights))[rows]
            yield SparseRows(len(chunk), rows, columns, weights)

    def packed_vectors(self, documents: Column) -> Column:
        """Return each document's weights in the binary format read by ``SparseRows.unpack``."""

        def vectorize(batch: pa.Array) -> pa.Array:
            return pa.concat_arrays([chunk.pack() for chunk in self.weigh(batch)])

        return arrow_udf(vectorize, "binary")(documents)

    def sparse_vectors(self, documents: Column) -> Column:
        """Return each document's sorted term indices (``columns``) and weights (``values``)."""

        def vectorize(batch: pa.Array) -> pa.Array:
            return pa.concat_arrays([chunk.to_structs() for chunk in self.weigh(batch)])

        return arrow_udf(vectorize, "columns array<int>, values array<double>")(
            documents
        )

    def weights(
        self, df: DataFrame, keys: Sequence[str], documents: Column
    ) -> DataFrame:
        """Return a row of ``keys``, ``term`` and ``weight`` per vocabulary term in a document."""

        def explode_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            terms = pa.array(self.terms, pa.string())
            for batch in batches:
                key_batch = batch.drop_columns("document")
                for chunk in self.weigh(batch["document"]):
                    yield (
                        key_batch.take(chunk.rows)
                        .append_column("term", terms.take(chunk.columns))
                        .append_column("weight", pa.array(chunk.values))
                    )
                    key_batch = key_batch.slice(chunk.height)

        template_df = df.select(*keys, lit("").alias("term"), lit(0.0).alias("weight"))
        return df.select(*keys, documents.alias("document")).mapInArrow(
            explode_weights, template_df.schema
        )


def compute_term_statistics(
    df: DataFrame,
    documents: Column,
    min_n: int,
    max_n: int,
    label: Column | None = None,
) -> DataFrame:
    """Compute document frequency (``doc_freq``) and total count (``total_freq``) per ``term``.

    If ``label`` is given, ``label_sum`` is its sum over the documents that contain the term.
    """
    measure_types = {"doc_freq": "long", "total_freq": "long"}
    input_cols = [documents.alias("document")]
    if label is not None:
        measure_types["label_sum"] = "double"
        input_cols.append(label.alias("label"))

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for chunk_slice in _get_chunk_slices(batch["document"]):
                buffer.append(_count_terms(batch[chunk_slice], min_n, max_n))
                if sum(map(len, buffer)) >= _COUNT_MERGE_THRESHOLD:
                    yield from _merge_counts(buffer)
                    buffer = []
        if buffer:
            yield from _merge_counts(buffer)

    schema = ", ".join(
        [
            "term string",
            *(f"{name} {data_type}" for name, data_type in measure_types.items()),
        ]
    )
    partial_counts = df.select(*input_cols).mapInArrow(compute_partial_counts, schema)
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in measure_types)
    )


def build_vocabulary_table(
    df: DataFrame, documents: Column, config: TermRules
) -> pa.Table:
    """Return statistics and smoothed ``idf`` for up to ``max_terms`` terms, in code point order."""
    n_documents = df.count()
    doc_freq = col("doc_freq")
    return (
        compute_term_statistics(df, documents, config.shortest, config.longest)
        .filter(
            doc_freq.between(
                config.min_docs, compute_max_doc_freq(n_documents, config.max_doc_share)
            )
        )
        .withColumn("idf", log((1 + n_documents) / (1 + doc_freq)) + 1)
        .orderBy(desc("total_freq"), "term")
        .limit(config.max_terms)
        .toArrow()
        .sort_by("term")
    )


def fit_vocabulary(df: DataFrame, documents: Column, config: TermRules) -> Vocabulary:
    return Vocabulary.from_table(config, build_vocabulary_table(df, documents, config))


def compute_max_doc_freq(n_documents: int, max_doc_share: float) -> int:
    """Return ``floor(n_documents * max_doc_share)``, avoiding floating-point off-by-one errors."""
    return n_documents * round(max_doc_share * 10**6) // 10**6


def _count_terms(batch: pa.RecordBatch, min_n: int, max_n: int) -> pa.RecordBatch:
    ngrams = find_ngrams(batch["document"], min_n, max_n)
    rows, term_ids, counts = count_pairs(ngrams.rows, ngrams.term_ids)

    def sum_by_term(weights: np.ndarray | None, dtype: type) -> np.ndarray:
        return np.bincount(term_ids, weights, len(ngrams.terms)).astype(dtype)

    totals = {
        "term": ngrams.terms,
        "doc_freq": sum_by_term(None, np.int64),
        "total_freq": sum_by_term(counts, np.int64),
    }
    if "label" in batch.schema.names:
        totals["label_sum"] = sum_by_term(batch["label"].to_numpy()[rows], np.float64)
    return pa.record_batch(totals)


def _merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    table = pa.Table.from_batches(counts)
    aggregations = [(name, "sum") for name in table.column_names[1:]]
    merged = table.group_by("term", use_threads=False).aggregate(aggregations)
    return merged.rename_columns(table.column_names).to_batches()


def _get_chunk_slices(documents: pa.Array) -> list[slice]:
    chunk_size = max(1, len(documents) * _CHUNK_BYTES // max(documents.nbytes, 1))
    return [
        slice(start, start + chunk_size)
        for start in range(0, max(len(documents), 1), chunk_size)
    ]
