import math
from collections import Counter

import numpy as np
import pytest

from shelfprice.llm.jobs import plan_source_mix
from shelfprice.llm.mixing import (
    mix_sources,
    resample_documents,
    compute_source_targets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_rows,
    with_conflicting_columns,
    split_words,
)


def test_redistributes_excess_from_capped_sources():
    targets = compute_source_targets(
        np.array([10, 100, 445, 445, 0]), np.array([5, 2, 1, 2, 9]), 3
    )
    assert targets == pytest.approx([30, 300, 670 / 3, 2 * 670 / 3, 0])


def test_handles_edge_case_documents_and_assigns_weights_in_source_order(spark):
    rows = [
        (n, "w " * (n % 9 + 1), "xx", ["a", "Z", "é", None][n % 4]) for n in range(360)
    ]
    rows += [(400 + n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[5], (None, "no id", "xx", "a"), (500, None, "xx", "silent")]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    result = mix_sources(documents_df, (1, 2, 3, 4, 5, 600)).collect()

    by_id = {row.doc_id: row for row in result}
    assert len(result) == len(rows)
    assert all(by_id[n].size == len(split_words(text)) for n, text, _, _ in rows)
    targets = {source: by_id[n].target for n, _, _, source in rows}
    sizes = {source: by_id[n].source_size for n, _, _, source in rows}
    capped_targets = {
        source: 3 * sizes[source] for source in ("a", "silent", "é", None)
    }
    remaining = sum(sizes.values()) - sum(capped_targets.values())
    assert targets == pytest.approx(
        {"Z": remaining / 4, "odd": 3 * remaining / 4, **capped_targets}
    )
    assert {by_id[n].copies for n, _, _, source in rows if source in ("a", None)} == {3}

    mixed_df = resample_documents(documents_df.repartition(5), (1, 2, 3, 4, 5, 600))
    assert mixed_df.columns == documents_df.columns
    expected_copies = Counter(row.doc_id for row in result for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies


def test_resamples_with_named_weights_without_broadcast(spark, nothing_fits_broadcast):
    rows = [(n, "w w w", "xx", "abc"[n % 3]) for n in range(300)]
    mixed_df = resample_documents(create_documents_df(spark, rows), {"a": 1, "b": 5})
    assert dict(mixed_df.groupBy("source").count().collect()) == {"a": 50, "b": 250}
    assert dict(mixed_df.distinct().groupBy("source").count().collect()) == {
        "a": 50,
        "b": 100,
    }


def test_handles_single_source_and_empty_input(spark):
    assert {
        row.copies
        for row in mix_sources(
            create_documents_df(spark, EDGE_CASE_TEXTS), [1]
        ).collect()
    } == {1}
    assert mix_sources(create_documents_df(spark, []), [1]).collect() == []


def test_sample_sources_reach_targets_with_exponentially_tilted_rates(spark, small_dir):
    sources = {
        row["doc_id"]: row["source"] for row in read_rows(small_dir, "documents")
    }
    plan_pdf = plan_source_mix(spark, small_dir).toPandas()
    assert plan_pdf.copies.between(
        np.floor(plan_pdf.rate), np.ceil(plan_pdf.rate)
    ).all()
    assert plan_pdf.rate.max() <= 3 and len(plan_pdf) == len(sources)
    for _, group in plan_pdf.groupby(plan_pdf.doc_id.map(sources)):
        target, size = group.target.iloc[0], group["size"]
        assert (group.rate * size).sum() == pytest.approx(target, abs=1)
        assert group.taken.sum() == pytest.approx(target, rel=0.02)
        tilt = math.log(group.rate[size.idxmin()]) / size.min()
        assert group.rate.tolist() == pytest.approx(
            np.exp(np.minimum(tilt * size, math.log(3)))
        )
