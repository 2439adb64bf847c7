"""Corpus processing jobs. Each applies one operator to a full table in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32
from pyspark.sql.types import StructType

from shelfprice.llm.backoff_lm import compute_backoff_scores
from shelfprice.llm.boilerplate import (
    extract_host,
    strip_boilerplate,
    extract_visible_text,
)
from shelfprice.llm.embedding_dedup import find_near_duplicate_vectors
from shelfprice.llm.language_id import fit_language_model, identify_languages
from shelfprice.llm.minhash_dedup import cluster_near_duplicates
from shelfprice.llm.mixing import SourceWeights, mix_sources
from shelfprice.llm.packing import assign_to_sequences, tokenize_and_chunk
from shelfprice.llm.quality import evaluate_quality
from shelfprice.llm.token_shards import read_token_shards, write_token_shards
from shelfprice.llm.warc import parse_page_id, read_archives, write_archives
from shelfprice.sources.location import resolve_job_folder
from shelfprice.sources.tables import read_table_with_schema

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 2048

# Required columns for each table.
TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table_with_schema(
        spark, data_dir, name, StructType.fromDDL(TABLE_SCHEMAS[name]), spread=True
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def encode_token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = "word_bpe_49k.json",
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the documents as Huffman-coded token shards, then read them back and return checksums."""
    output_path = resolve_job_folder(spark, output_dir).path
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_shards(
        documents, output_path, resolve_tokenizer_path(tokenizer, tokenizer_dir), end_id
    )
    shards_df = read_token_shards(spark, output_path)
    return shards_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on an 80% split and predict the language of every document."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~is_held_out))
    texts = documents.select("doc_id", is_held_out.alias("held_out"), "text")
    return identify_languages(texts, model).drop("text")


def score_with_backoff(spark: SparkSession, data_dir: str, order: int = 3) -> DataFrame:
    """Score each document with a leave-one-out stupid-backoff language model."""
    return compute_backoff_scores(
        read_corpus_table(spark, data_dir, "documents"), order=order
    )


def plan_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    tokenizer_dir: str | None = None,
    end_id: int = 0,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Bin-pack the documents into sequences and return each chunk's checksum and position."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(
        documents, resolve_tokenizer_path(tokenizer, tokenizer_dir), end_id, capacity
    )
    return assign_to_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read back record metadata."""
    output_path = resolve_job_folder(spark, output_dir).path
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), output_path, min_revisit_bytes
    )
    return read_archives(spark, output_path).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
        "url",
    )


def dedup_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Cluster embeddings by cosine similarity and flag one representative per cluster."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def dedup_documents(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag one representative per cluster."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), threshold
    )


def strip_host_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's text and remove lines repeated across pages from the same host."""
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_visible_text(col("html")).alias("text"),
    )
    return strip_boilerplate(pages, "host")


def strip_source_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines repeated across documents from the same source."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return strip_boilerplate(documents.select("doc_id", "source", "text"), "source")


def filter_by_quality(
    spark: SparkSession, data_dir: str, tolerance: float = 3.0
) -> DataFrame:
    """Check each document's quality metrics against thresholds fitted to its language and source."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"), tolerance)


def plan_source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: SourceWeights = SOURCE_WEIGHTS,
    max_copies: int = 3,
) -> DataFrame:
    """Compute per-document sample counts so that each source's share of words matches its weight."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents"), weights, max_copies
    )
