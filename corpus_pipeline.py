"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir). All but the last preserve the document
columns, so any stage can also be run on its own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from shelfprice.llm.boilerplate import strip_boilerplate
from shelfprice.llm.jobs import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    read_corpus_table,
    resolve_tokenizer_path,
)
from shelfprice.llm.language_id import fit_language_model, filter_by_language_score
from shelfprice.llm.minhash_dedup import drop_near_duplicates
from shelfprice.llm.mixing import resample_documents
from shelfprice.llm.packing import assign_to_sequences, tokenize_and_chunk
from shelfprice.llm.staging import write_staging_table
from shelfprice.sources.location import resolve_job_folder

# Spark's default Arrow batch size assumes narrow rows. Batches of full documents would hold
# hundreds of megabytes of off-heap buffers per executor, so stages that use Python set this limit.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4_000_000


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop those that clearly match no language."""
    spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    return filter_by_language_score(docs, fit_language_model(docs))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that repeat across documents from the same source."""
    cleaned_df = strip_boilerplate(docs, "source", with_counts=False)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates."""
    spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    return resample_documents(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk and its token ids to a sequence position."""
    spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    chunks_df = tokenize_and_chunk(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), 0, SEQUENCE_TOKENS
    )
    return assign_to_sequences(
        chunks_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", keep_one_of_each_copy),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is written to a Parquet table named after the stage and read by the next.
    """
    job_dir = resolve_job_folder(spark, output_dir)
    original_limit = spark.conf.get(ARROW_BATCH_BYTES_KEY)
    docs = read_corpus_table(spark, sf_dir, "documents")
    try:
        for stage_name, stage_fn in STAGES:
            docs = write_staging_table(
                stage_fn(spark, docs, sf_dir), job_dir / stage_name
            )
    finally:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, original_limit)
    return docs
