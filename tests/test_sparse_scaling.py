"""Tests for robust scaling of sparse inputs. All test data is synthetic."""

import numpy as np
import pytest

from shelfprice.models.blocks import ScaledSparse, Terms
from shelfprice.operators.tfidf import TermRules
from shelfprice.sources.tables import create_small_table


def to_dense_matrix(block, df):
    rows = block.add(df, "inputs").orderBy("id").collect()
    matrix = np.zeros((len(rows), block.width))
    for dense_row, row in zip(matrix, rows, strict=True):
        assert row.inputs["columns"] == sorted(set(row.inputs["columns"]))
        dense_row[row.inputs["columns"]] = row.inputs["values"]
    return matrix


@pytest.mark.parametrize("frequent", [[], ["box", "w3x", "zinc"]])
def test_sparse_scaling_matches_dense_without_per_row_sort(spark, frequent):
    texts = [
        (i, [f"w{i % 11}", *frequent[: i % 5]] if i % 9 else []) for i in range(60)
    ]
    df = create_small_table(spark, [*texts, (60, None)], "id int, words array<string>")
    scaler = ScaledSparse(Terms("words", TermRules(100))).fit(df)
    unscaled = to_dense_matrix(scaler.block, df)
    q1, median, q3 = np.quantile(unscaled, [0.25, 0.5, 0.75], axis=0)
    expected = (unscaled - median) / np.where(q3 > q1, q3 - q1, 1)
    assert len(scaler.common) == len(frequent)
    assert to_dense_matrix(scaler, df) == pytest.approx(expected, abs=1e-12)
    plan = scaler.add(df, "inputs")._jdf.queryExecution().analyzed().toString()
    assert "sort_array" not in plan
