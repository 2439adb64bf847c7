"""Count n-grams in an Arrow batch of documents.

A document is either a list of word tokens or a string, whose tokens are its code points. N-grams
are integer-encoded, and only the distinct ones in a batch are decoded to strings. Exploding them
into rows instead would inflate the data by up to 50x before the first aggregation.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


class NgramOccurrences(NamedTuple):
    """N-gram occurrences, where entry ``i`` is ``terms[term_ids[i]]`` in document ``rows[i]``."""

    terms: pa.Array
    rows: np.ndarray
    term_ids: np.ndarray


def find_ngrams(documents: pa.Array, min_n: int, max_n: int) -> NgramOccurrences:
    """Extract each document's n-grams of ``min_n`` to ``max_n`` tokens. Null documents yield none."""
    vocab, token_ids, lengths, separator = _encode_units(documents)
    doc_indices = np.arange(len(documents), dtype=np.int32)
    end_offsets = np.cumsum(lengths)

    term_arrays, rows, term_ids = [], [], []
    is_valid = np.ones(len(token_ids), bool)
    ngram_ids = token_ids
    terms = vocab
    for n in range(1, max_n + 1):
        if n > 1:
            is_valid[end_offsets[lengths >= n - 1] - (n - 1)] = False
            is_valid = is_valid[:-1]
            code_range = len(terms) * len(vocab)
            codes = ngram_ids[:-1] * np.int64(len(vocab))
            codes += token_ids[n - 1 :]
            # N-grams that cross a document boundary must not add terms, so reuse a valid code.
            codes[~is_valid] = codes[is_valid.argmax()] if is_valid.any() else 0
            ngram_ids, unique_codes = _factorize_codes(codes, code_range)
            prefix_ids, suffix_ids = np.divmod(
                unique_codes[: np.count_nonzero(is_valid)], max(len(vocab), 1)
            )
            terms = pc.binary_join_element_wise(
                terms.take(prefix_ids), vocab.take(suffix_ids), separator
            )
        if n >= min_n:
            rows.append(np.repeat(doc_indices, np.maximum(lengths - (n - 1), 0)))
            term_ids.append(ngram_ids[is_valid] + sum(map(len, term_arrays)))
            term_arrays.append(terms)
    return NgramOccurrences(
        pa.concat_arrays(term_arrays), np.concatenate(rows), np.concatenate(term_ids)
    )


def count_pairs(
    rows: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, term) pairs and their counts, sorted by row and then term."""
    row_bits, term_bits = (
        int(ids.max(initial=0)).bit_length() for ids in (rows, term_ids)
    )
    pair_keys = rows.astype(np.int32 if row_bits + term_bits < 32 else np.int64)
    pair_keys <<= term_bits
    pair_keys |= term_ids
    pair_keys.sort()
    is_boundary = np.ones(len(pair_keys) + 1, bool)
    np.not_equal(pair_keys[1:], pair_keys[:-1], out=is_boundary[1:-1])
    offsets = np.flatnonzero(is_boundary)
    pair_keys = pair_keys.take(offsets[:-1])
    return pair_keys >> term_bits, pair_keys & ((1 << term_bits) - 1), np.diff(offsets)


def _factorize_codes(
    codes: np.ndarray, code_range: int
) -> tuple[np.ndarray, np.ndarray]:
    """Factorize codes below ``code_range`` into (indices, unique codes). Small ranges skip hashing."""
    if not 0 < code_range <= 8 * len(codes):
        indices, unique_codes = pd.factorize(codes, size_hint=1 << 15)
        return indices.astype(np.int32), unique_codes
    is_used = np.zeros(code_range, bool)
    indices = np.empty(code_range, np.int32)
    is_used[codes] = True
    unique_codes = np.flatnonzero(is_used)
    indices[unique_codes] = np.arange(len(unique_codes))
    return indices.take(codes), unique_codes


def _encode_units(documents: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, str]:
    """Dictionary-encode documents into (vocabulary, token ids, tokens per document, separator)."""
    if pa.types.is_string(documents.type) or pa.types.is_large_string(documents.type):
        texts = documents.fill_null("")
        code_points = np.frombuffer(
            "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
        )
        token_ids, unique_codes = _factorize_codes(
            code_points, int(code_points.max(initial=0)) + 1
        )
        vocab = pa.array(map(chr, unique_codes), pa.string())
        return vocab, token_ids, pc.utf8_length(texts).to_numpy(), ""
    encoded = documents.flatten().dictionary_encode()
    lengths = pc.list_value_length(documents).fill_null(0).to_numpy()
    token_ids = encoded.indices.to_numpy()
    return encoded.dictionary.cast(pa.string()), token_ids, lengths, " "
