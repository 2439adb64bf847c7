"""Tests for ridge regression on high-dimensional sparse features. All test data is synthetic."""

import numpy as np
import pytest

from shelfprice.functions.matrices import SparseRows
from shelfprice.models import linear
from shelfprice.models.examples import TrainingData
from shelfprice.sources.tables import create_small_table


def test_sparse_ridge_matches_closed_form_without_iterative_solver(spark, monkeypatch):
    rng = np.random.default_rng(1)
    width = linear.MAX_ONE_PASS_FEATURES + 1
    matrix = rng.random((8000, width)) * (rng.random((8000, width)) < 0.07)
    matrix[0], matrix[:, 1], matrix[:, 2] = 0, 0, matrix[:, 3]
    labels = 3 + matrix @ rng.normal(size=width) + rng.normal(size=len(matrix))
    rows = [
        (
            {"columns": np.flatnonzero(row).tolist(), "values": row[row != 0].tolist()},
            label,
        )
        for row, label in zip(matrix, labels.tolist(), strict=True)
    ]
    schema = "inputs struct<columns: array<int>, values: array<double>>, label double"
    monkeypatch.setattr(linear, "_fit_by_passes", None)
    model = linear.Ridge(2.0).fit(
        TrainingData(width, create_small_table(spark, rows, schema))
    )

    centred = matrix - matrix.mean(axis=0)
    expected = np.linalg.solve(
        centred.T @ centred + 2 * np.eye(width), centred.T @ labels
    )
    assert model.weights == pytest.approx(expected, abs=1e-9)
    assert model.intercept == pytest.approx((labels - matrix @ expected).mean())


@pytest.mark.parametrize(
    "shares", [[0.01, 0.9, 0.02, 0.3, 0], [0.5, 1], [0.01, 0.02], [0]]
)
def test_gram_matrix_uses_sparse_products_only_for_rare_features(shares):
    rng, width = np.random.default_rng(3), len(shares)
    matrix = rng.random((2000, width)) * (rng.random((2000, width)) < shares)
    inputs = SparseRows(len(matrix), *matrix.nonzero(), matrix[matrix != 0])
    offsets = np.cumsum(np.arange(width, 0, -1)) - width
    gram = np.zeros(width * (width + 1) // 2)
    rare_inputs = linear._add_dense_products(gram, offsets, inputs)
    assert set(rare_inputs.columns) == {
        i for i, density in enumerate(shares) if 0 < density < 0.05
    }
    linear._add_sparse_products(gram, offsets, rare_inputs)
    assert gram == pytest.approx((matrix.T @ matrix)[np.triu_indices(width)])
