"""Test n-gram counts against a naive reference implementation, using synthetic text."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfprice.functions.ngrams import count_pairs, find_ngrams

TEXTS = st.lists(st.none() | st.text("abé\U0001f375", max_size=9), max_size=6)


def count_ngrams(documents, min_n, max_n):
    ngrams = find_ngrams(documents, min_n, max_n)
    terms = ngrams.terms.to_pylist()
    entries = count_pairs(ngrams.rows, ngrams.term_ids)
    counts = {
        (row, terms[term_id]): count
        for row, term_id, count in zip(*entries, strict=True)
    }
    assert sorted(terms) == sorted({term for _, term in counts})
    return counts


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS, st.integers(1, 3), st.integers(3, 5), st.sampled_from(["", " "]))
def test_char_and_word_ngram_counts_match_reference(texts, min_n, max_n, separator):
    expected = Counter(
        (row, separator.join(text[start : start + n]))
        for row, text in enumerate(texts)
        for n in range(min_n, max_n + 1)
        for start in range(len(text or "") - n + 1)
    )
    words = [None if text is None else list(text) for text in texts]
    documents = (
        pa.array(words, pa.list_(pa.string()))
        if separator
        else pa.array(texts, pa.string())
    )
    assert count_ngrams(documents, min_n, max_n) == expected


def test_small_alphabet_skips_hashing(monkeypatch):
    monkeypatch.setattr("pandas.factorize", None)
    assert count_ngrams(pa.array(["ab" * 50]), 3, 3) == {(0, "aba"): 49, (0, "bab"): 49}


def test_count_pairs_avoids_int32_overflow():
    rows, term_ids = np.array([[70_000, 1, 70_000], [90_000, 2, 90_000]], np.int32)
    assert np.array_equal(
        count_pairs(rows, term_ids), [[1, 70_000], [2, 90_000], [1, 2]]
    )
