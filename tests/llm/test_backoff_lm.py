import math
from collections import Counter

import pytest

from shelfprice.llm.backoff_lm import compute_backoff_scores
from shelfprice.llm.jobs import score_with_backoff
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)


def count_ngrams(text, order):
    """Count n-grams up to length ``order``. The empty n-gram is counted once per word."""
    words = tuple(word.lower() for word in split_words(text))
    spans = (
        (end - n, end) for end in range(1, len(words) + 1) for n in range(order + 1)
    )
    return Counter(words[start:end] for start, end in spans if start >= 0)


def brute_force_scores(texts, corpus=None, order=3):
    corpus_counts = Counter()
    for text in texts if corpus is None else corpus:
        corpus_counts.update(count_ngrams(text, order))
    for text in texts:
        held_out_counts = count_ngrams(text, order) if corpus is None else Counter()

        def score(ngram, held_out_counts=held_out_counts):
            if not ngram:
                return 1 / max(corpus_counts[()] - held_out_counts[()], 1)
            count = corpus_counts[ngram] - held_out_counts[ngram]
            return (
                count / (corpus_counts[ngram[:-1]] - held_out_counts[ngram[:-1]])
                if count
                else 0.4 * score(ngram[1:])
            )

        words = tuple(word.lower() for word in split_words(text))
        ngrams = (words[max(end - order, 0) : end] for end in range(1, len(words) + 1))
        yield sum(math.log10(score(ngram)) for ngram in ngrams)


def collect_scores(df):
    return [row.log10_score for row in df.orderBy("doc_id").collect()]


def test_score_matches_manual_calculation(spark):
    corpus = create_documents_df(spark, ["a b c", "A b d", "c a"])
    (result,) = compute_backoff_scores(
        create_documents_df(spark, ["a b c a z"]), corpus
    ).collect()
    expected = 3 / 8 * 2 / 3 * 1 / 2 * (0.4 * 1 / 2) * (0.4**3 / 8)
    assert (result.n_words, result.n_backed_off, result.n_unseen) == (5, 2, 1)
    assert result.log10_score == pytest.approx(math.log10(expected))
    assert result.perplexity == pytest.approx(expected**-0.2)


def test_scores_edge_case_documents_across_blocks_and_lanes(spark, monkeypatch):
    monkeypatch.setattr("shelfprice.llm.backoff_lm.BLOCK_BYTES", 800)
    monkeypatch.setattr("shelfprice.llm.backoff_lm.BLOCKS_PER_LANE", 4)
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(n % 25, 100, "a b") for n in range(30)]
        + ["again and " * 9000]
    )
    result = compute_backoff_scores(
        with_conflicting_columns(create_documents_df(spark, texts)), order=4, passes=2
    )
    assert collect_scores(result) == pytest.approx(
        list(brute_force_scores(texts, order=4))
    )
    assert (
        result.filter("doc_id < 3 AND n_words = 0 AND perplexity IS NULL").count() == 3
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(None, "a b"), (7, "a b"), (7, "a b")]]
)
def test_handles_empty_null_and_duplicate_inputs(spark, rows):
    result = compute_backoff_scores(create_documents_df(spark, rows), passes=1)
    assert collect_scores(result) == pytest.approx(
        list(brute_force_scores([text for _, text in rows]))
    )


def test_sample_document_scores_match_brute_force(spark, tiny_dir):
    rows = sorted(read_rows(tiny_dir, "documents"), key=lambda row: row["doc_id"])
    expected = list(brute_force_scores([row["text"] for row in rows]))
    assert collect_scores(score_with_backoff(spark, tiny_dir)) == pytest.approx(
        expected
    )
