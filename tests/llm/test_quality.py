import re
from collections import Counter

import numpy as np
import pytest

from shelfprice.llm import quantile_sketch
from shelfprice.llm.jobs import filter_by_quality
from shelfprice.llm.quality import evaluate_quality
from shelfprice.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    split_words,
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def run_quality_checks(spark, rows, **kwargs):
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    return evaluate_quality(documents_df, **kwargs).orderBy("doc_id").collect()


def test_merged_sketch_quantiles_are_within_relative_accuracy(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 2700), np.zeros(300))
    rows = [("all", n % 7, value) for n, value in enumerate([*values.tolist(), None])]
    df = create_small_table(spark, rows, "whole string, part int, value double")
    partial_sketches = quantile_sketch.build_sketch(df, ["whole", "part"], "value")
    merged_sketch = quantile_sketch.merge(partial_sketches, ["whole"])
    probabilities = {"zero": 0.05, "low": 0.25, "high": 0.99}
    result = quantile_sketch.quantiles(merged_sketch, ["whole"], probabilities).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert result[1] == 3000 and result[2:] == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ACCURACY
    )
    assert {*merged_sketch.collect()} == {
        *quantile_sketch.build_sketch(df, ["whole"], "value").collect()
    }


def test_metrics_match_reference_on_edge_case_texts(spark):
    passage = generate_text(1, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\na\n \n \na\r\n<b> & #c\na",
        f"{passage} {generate_text(2, 70)} {passage}",
        f"{passage} {generate_text(2, 69)} {passage}",
        "x " * 9,
        generate_text(3, 500_000),
        passage,
    ]
    rows = [(None, passage), *enumerate(texts), (len(texts) - 1, passage)]
    assert [row[:7] for row in run_quality_checks(spark, rows)] == [
        (n, *reference_quality_metrics(t)) for n, t in rows
    ]
    assert run_quality_checks(spark, []) == []
    assert [row.kept for row in run_quality_checks(spark, [None, "short"])] == [
        False,
        False,
    ]


def test_thresholds_adapt_to_language_and_source(spark):
    def generate_code_text(seed):
        return generate_text(seed, 200).replace("ka", "#$")

    def generate_long_word_text(seed):
        return generate_text(seed, 200, "schaft lichkeit ungen strich")

    baseline = [(generate_text(n, 200), "en", "news") for n in range(60)]
    baseline += [(generate_code_text(n), "en", "code") for n in range(15)]
    baseline += [(generate_long_word_text(n), None, None) for n in range(15)]
    cases = [
        (generate_code_text(99), "en", "news", ["symbols"]),
        (generate_code_text(99), "en", "code", []),
        (generate_long_word_text(99), "en", "news", ["word_length"]),
        (generate_long_word_text(99), None, "tiny source", []),
        (generate_text(99, 200), None, None, ["word_length"]),
        (generate_text(99, 200).upper(), "tiny language", "news", ["capitals"]),
        (generate_text(99, 200) + "\nagain" * 5, "en", "news", ["duplicate_lines"]),
    ]
    rows = [(n, *row[:3]) for n, row in enumerate(baseline + cases)]
    result = run_quality_checks(spark, rows, least_documents=10)
    assert [row.reasons for row in result] == [[]] * len(baseline) + [
        row[3] for row in cases
    ]
    assert all(row.kept == (not row.reasons) for row in result)


def test_keeps_high_quality_and_drops_low_quality_sample_documents(spark, small_dir):
    by_id = {row.doc_id: row for row in filter_by_quality(spark, small_dir).collect()}
    for row in read_rows(small_dir, "documents"):
        assert by_id[row["doc_id"]][1:7] == reference_quality_metrics(row["text"])
    labelled = [
        (row["quality"], by_id[row["doc_id"]]) for row in read_rows(small_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for is_high_quality, row in labelled
                if is_high_quality and not row.base_failed
            ]
        )
        > 0.95
    )
    assert (
        np.mean([row.kept for is_high_quality, row in labelled if not is_high_quality])
        < 0.3
    )
