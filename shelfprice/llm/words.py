"""Task-local tokenization and word n-gram hashing for batches of text."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from shelfprice.llm.arrays import GOLDEN_GAMMA, run_offsets, run_sums, mix64

# Bytes of text a task processes at a time, to bound memory use. Individual texts are never split.
SLICE_BYTES = 2 << 20


class Words(NamedTuple):
    """Flattened, dictionary-encoded words: ``codes`` index into the distinct ``spellings``."""

    spellings: pa.Array
    codes: np.ndarray
    per_text: np.ndarray


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), text_or_empty())


def iter_slices(array: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices that split a string or binary array into chunks of about ``limit`` bytes.

    Unused Arrow memory is released to the OS after the last slice. Python workers are reused
    across tasks and would otherwise each retain their peak allocation.
    """
    byte_offsets = run_offsets(pc.binary_length(array).to_numpy())[:-1]
    starts = np.flatnonzero(np.diff(byte_offsets // limit, prepend=-1)).tolist()
    yield from map(slice, starts, [*starts[1:], len(array)])
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk] for batch in batches for chunk in iter_slices(batch[column], limit)
    )


def split_words(texts: pa.Array) -> Words:
    """Split on spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != encoded.dictionary.index("").as_py()
    word_counts = run_sums(is_word, tokens.value_lengths().to_numpy(), np.int64)
    return Words(encoded.dictionary, codes[is_word], word_counts)


def casefold_hashes(words: pa.Array) -> np.ndarray:
    """Return a case-insensitive 64-bit hash of each word."""
    lowered = pc.utf8_lower(words).cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, lowered), np.uint64, len(lowered))


def window_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a rolling hash of the ``window_size`` words ending at each word.

    Windows can cross text boundaries; the caller must filter those out.
    """
    hashes = word_hashes.copy()
    for lag in range(1, window_size):
        hashes *= GOLDEN_GAMMA
        hashes[lag:] += word_hashes[:-lag]
    return mix64(hashes)
