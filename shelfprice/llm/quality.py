"""Document quality filters with adaptive thresholds per language and source."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_entries,
    max_by,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfprice.llm import quantile_sketch
from shelfprice.llm.arrays import run_ids, run_ranges, run_sums, mix64, unpack_runs
from shelfprice.llm.words import (
    Words,
    slice_batches,
    split_words,
    text_or_empty,
    window_hashes,
)
from shelfprice.operators.joins import skew_aware_join
from shelfprice.session import materialize

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
REPEAT_WINDOW = 8

# Base rules: shorter or more repetitive texts are rejected regardless of language and source.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


class QualitySignal(NamedTuple):
    """A ratio of two count columns. ``least_spread`` is the floor on its interquartile range."""

    count: str
    per: str
    least_spread: float
    may_be_low: bool = True


QUALITY_SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.25, may_be_low=False),
    "symbols": QualitySignal("n_symbols", "word_chars", 0.01),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.03),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.1),
}

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


def evaluate_quality(
    documents: DataFrame, tolerance: float = 3.0, least_documents: int = 100
) -> DataFrame:
    """Compute quality signals over each full ``text`` and flag passing documents as ``kept``.

    Returns ``doc_id``, the counts from ``compute_text_counts``, ``base_failed``, ``kept`` and
    ``reasons``, the names of the ``QUALITY_SIGNALS`` that are out of bounds. A signal may lie up to
    ``tolerance`` interquartile ranges beyond the quartiles of its ``lang`` and ``source``, so a
    group without outliers loses no documents. Texts shorter than the group median have noisier
    ratios, so their tolerance is scaled by ``sqrt(median / n_words)``. Bounds are inclusive.

    Quartiles come from sketches of all documents that pass the base rules. A group with fewer than
    ``least_documents`` of those falls back to the merged sketch of its language, then the corpus.

    A null or empty text has no words and fails the base rules. A null language or source is
    grouped like any other value. Rows are evaluated and counted individually, even with a null or
    duplicate ``doc_id``. Other columns are ignored, and empty input returns no rows.
    """
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    counts_df = materialize(compute_text_counts(documents)).withColumns(
        {
            "base_failed": (n_words < MIN_WORDS) | is_repetitive,
            "group": struct("lang", "source"),
        }
    )
    quartiles_df = _compute_group_quartiles(
        counts_df.where(~col("base_failed")), least_documents
    )

    iqr_multiplier = tolerance * sqrt(
        greatest(try_divide("usual.n_words.median", n_words), lit(1))
    )
    reasons = []
    for name, signal in QUALITY_SIGNALS.items():
        value = _signal_ratio(signal)
        q1 = col(f"usual.{name}.low")
        q3 = col(f"usual.{name}.high")
        margin = iqr_multiplier * greatest(q3 - q1, lit(signal.least_spread))
        is_outlier = (value > q3 + margin) | (value < q1 - margin) & (
            not signal.may_be_low
        )
        reasons.append(when(is_outlier, name))
    return (
        skew_aware_join(counts_df, materialize(quartiles_df), "group")
        .withColumn("usual", map_from_entries("entries"))
        .withColumn("reasons", array_compact(array(*reasons)))
        .withColumn("kept", ~col("base_failed") & (size("reasons") == 0))
        .select(
            "doc_id",
            *_COUNT_COLUMNS[:5],
            "base_failed",
            "kept",
            "reasons",
            *_COUNT_COLUMNS[5:],
        )
    )


def compute_text_counts(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and text counts, splitting words on ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters in ``SYMBOLS`` and
    ``n_capitals`` the letters A to Z. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any n-gram
    of ``REPEAT_WINDOW`` words that occurs more than once in the text.
    """
    group_columns = (col(name).cast("string") for name in ("lang", "source"))
    texts_df = documents.select(
        col("doc_id").cast("long"), *group_columns, text_or_empty()
    )
    counts_schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    return texts_df.mapInArrow(
        _compute_batch_counts,
        f"doc_id long, lang string, source string, {counts_schema}",
    )


def _signal_ratio(signal: QualitySignal) -> Column:
    return try_divide(signal.count, signal.per)


def _compute_group_quartiles(counts_df: DataFrame, least_documents: int) -> DataFrame:
    """Return one row per ``group``, with an ``entries`` array of (signal, quartiles) pairs."""
    metrics = {name: _signal_ratio(signal) for name, signal in QUALITY_SIGNALS.items()}
    metrics["n_words"] = col("n_words").cast("double")
    wide_df = counts_df.select(
        "group", *(value.alias(name) for name, value in metrics.items())
    )
    long_df = wide_df.unpivot("group", list(metrics), "signal", "value")
    sketches_df = materialize(
        quantile_sketch.build_sketch(long_df, ["group", "signal"], "value")
    )

    # A scope is a rollup level: [lang, source], [lang], or [] for the whole corpus.
    hierarchy = array("group.lang", "group.source")
    scope = explode(array(*(F.slice(hierarchy, 1, depth) for depth in range(3))))
    keys = ["scope", "signal"]
    quartiles = {"low": 0.25, "median": 0.5, "high": 0.75}
    merged_df = quantile_sketch.merge(sketches_df.withColumn("scope", scope), keys)
    entries = collect_list(struct("signal", struct(*quartiles)))
    scopes_df = (
        quantile_sketch.quantiles(merged_df, keys, quartiles)
        .where((col("count") >= least_documents) | (size("scope") == 0))
        .groupBy("scope")
        .agg(entries.alias("entries"))
    )
    candidates_df = (
        sketches_df.select("group")
        .distinct()
        .withColumn("scope", scope)
        .join(scopes_df, "scope")
    )
    return candidates_df.groupBy("group").agg(
        max_by("entries", size("scope")).alias("entries")
    )


def _compute_batch_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    continuation_bytes = bytes(range(0x80, 0xC0))
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        data, sizes = unpack_runs(batch["text"], np.uint8)
        n_lines, n_dup_lines = _count_lines(batch["text"])
        counts = (
            words.per_text,
            sizes
            - _count_bytes(data, sizes, WHITE_SPACE.encode() + continuation_bytes),
            _count_bytes(data, sizes, SYMBOLS),
            n_dup_lines,
            _count_repeated_words(words),
            n_lines,
            _count_bytes(data, sizes, bytes(range(ord("A"), ord("Z") + 1))),
        )
        metadata = batch.drop_columns("text")
        yield pa.record_batch(
            [*metadata.columns, *counts], [*metadata.column_names, *_COUNT_COLUMNS]
        )


def _count_bytes(
    data: np.ndarray, sizes: np.ndarray, target_bytes: bytes
) -> np.ndarray:
    mask = data.tobytes().translate(bytes(byte in target_bytes for byte in range(256)))
    return run_sums(np.frombuffer(mask, np.uint8), sizes, np.int32).astype(np.int64)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    lines_per_text = lines.value_lengths().to_numpy()
    codes = encoded.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim(encoded.dictionary, WHITE_SPACE)).to_numpy()[
            codes
        ]
        > 0
    )
    is_duplicate = pd.Index(
        run_ids(lines_per_text) * len(encoded.dictionary) + codes
    ).duplicated()
    return tuple(
        run_sums(
            np.stack([has_word, has_word & is_duplicate]), lines_per_text, np.int64
        )
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    text_word_hashes = mix64(
        run_ids(words.per_text) * len(words.spellings) + words.codes
    )
    window_ends = np.flatnonzero(run_ranges(0, words.per_text) >= REPEAT_WINDOW - 1)
    window_ends = window_ends[
        pd.Index(
            window_hashes(text_word_hashes, REPEAT_WINDOW)[window_ends]
        ).duplicated(keep=False)
    ]
    is_covered = np.zeros(len(text_word_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[window_ends - offset] = True
    return run_sums(is_covered, words.per_text, np.int64)
