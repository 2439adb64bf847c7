from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)


def run_and_collect(spark, tmp_path, rows):
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    documents_df.selectExpr("*", "length(text) AS n_chars").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus_pipeline.run_pipeline(spark, str(tmp_path), str(tmp_path / "out"))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        df.columns == [*documents_df.columns, "n_chars"] for df in stage_dfs[:-1]
    )
    return [df.collect() for df in stage_dfs]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rows = [
        (n, f"kalo miru\n{generate_text(n, 50 + n)}", "xx", "ab"[n % 2])
        for n in range(60)
    ]
    rows += [rows[3], (60, f"{generate_text(0, 50)} sa", None, "a")]
    rows += [
        (70 + n, text, None, "b")
        for n, text in enumerate([*EDGE_CASE_TEXTS[:3], "1234 !!"])
    ]
    language_filtered, cleaned, deduped, mixed, packed = run_and_collect(
        spark, tmp_path, rows
    )

    assert sorted(row.doc_id for row in language_filtered) == sorted([*range(61), 3])
    assert len(cleaned) == 62 and all("\n" not in row.text for row in cleaned)
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert sorted(row.doc_id for row in deduped) == list(range(60))
    word_counts = Counter(row.source for row in mixed for _ in row.text.split())
    assert word_counts["a"] / word_counts["b"] == pytest.approx(5 / 2, rel=0.05)
    ids = reference_token_ids("byte_bpe_50k.json", [row.text for row in mixed], 0)
    expected = (
        (row.doc_id, len(doc_tokens))
        for row, doc_tokens in zip(mixed, ids, strict=True)
    )
    assert sorted((row.doc_id, row.length) for row in packed) == sorted(expected)


def test_handles_empty_input(spark, tmp_path):
    assert run_and_collect(spark, tmp_path, []) == [[]] * 5
