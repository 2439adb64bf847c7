"""Test linear models and stacking against closed-form NumPy solutions."""

import itertools

import numpy as np
import pandas as pd
import pytest
from shelfprice.models.persistence import load_model
from shelfprice.models.stacking import Stack
from shelfprice.plans import ensembles
from shelfprice.sources.location import Location
from shelfprice.sources.tables import SCORE_COLUMNS, read_table
from tests.support import (
    current_version_dir,
    filter_priced_rows,
    read_csv_folder,
    read_pandas,
    smape,
    write_tables,
)

MODELS = list(SCORE_COLUMNS)


def fit_ridge(features, labels):
    """Fit ridge regression and return the weights followed by the intercept.

    Solved as least squares, with one extra row per penalised weight.
    """
    design = np.column_stack([features, np.ones(len(labels))])
    penalty = np.eye(design.shape[1])[:-1]
    return np.linalg.lstsq(
        np.vstack([design, penalty]), [*labels, *[0] * len(penalty)]
    )[0]


def predict_linear(features, coefficients):
    return np.asarray(features) @ coefficients[:-1] + coefficients[-1]


def mask_invalid_scores(scores):
    return scores[MODELS].where(np.isfinite(scores[MODELS]) & (scores[MODELS] < 100))


@pytest.fixture
def stack(data_dir):
    """Return the valid out-of-fold rows, top three models and per-fold meta-model coefficients."""
    catalog = filter_priced_rows(read_pandas(data_dir, "catalog_train"))
    oof = read_pandas(data_dir, "oof_scores").merge(catalog)
    oof = oof[mask_invalid_scores(oof).notna().all(axis=1)]

    def mean_fold_smape(model):
        return np.mean(
            [smape(np.expm1(pdf[model]), pdf.price) for _, pdf in oof.groupby("fold")]
        )

    top_models = sorted(MODELS, key=mean_fold_smape)[:3]
    train_by_fold = {fold: oof[oof.fold != fold] for fold in oof.fold.unique()}
    return (
        oof,
        top_models,
        {
            fold: fit_ridge(pdf[top_models], np.log1p(pdf.price))
            for fold, pdf in train_by_fold.items()
        },
    )


def test_meta_models_match_closed_form_ridge(spark, data_dir, stack, tmp_path):
    oof, top_models, meta_models = stack
    actual = ensembles.stack_meta_models(spark, data_dir, str(tmp_path)).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        (fold, term): pytest.approx((value, (oof.fold != fold).sum()), rel=1e-8)
        for fold, coefficients in meta_models.items()
        for term, value in zip([*top_models, "intercept"], coefficients, strict=True)
    }
    assert load_model(Location(spark, str(tmp_path)), Stack).selected == top_models


def test_stacking_gain(spark, data_dir, stack):
    oof, top_models, meta_models = stack
    stacked = [
        predict_linear(scores, meta_models[fold])
        for fold, *scores in oof[["fold", *top_models]].to_numpy()
    ]
    predictions = (oof[top_models[0]], oof[top_models].mean(axis=1), stacked)
    errors = [smape(np.expm1(scores), oof.price) for scores in predictions]
    (row,) = ensembles.stacking_gain(spark, data_dir).collect()
    assert row[:2] == (len(oof), top_models[0])
    assert row[2:] == pytest.approx((*errors, errors[1] - errors[2]), rel=1e-8)


def test_stacked_submission(spark, data_dir, stack, tmp_path):
    _, top_models, meta_models = stack
    scores = read_pandas(data_dir, "test_scores").drop_duplicates()
    ids = read_pandas(data_dir, "catalog_test").sample_id.sort_values()
    mean_scores = (
        mask_invalid_scores(scores)
        .groupby(scores.sample_id)
        .mean()
        .reindex(ids)[top_models]
    )
    expected = np.maximum(
        0.01,
        np.expm1(
            np.mean([predict_linear(mean_scores, c) for c in meta_models.values()], 0)
        ),
    )
    actual_pdf = ensembles.stacked_submission(spark, data_dir, str(tmp_path)).toPandas()
    written_pdf = read_csv_folder(current_version_dir(tmp_path) / "submission")
    assert (
        actual_pdf.sort_values("sample_id").is_fallback.tolist()
        == np.isnan(expected).tolist()
    )
    for pdf in (actual_pdf, written_pdf):
        assert np.allclose(
            pdf.sort_values("sample_id").price, np.nan_to_num(expected, nan=19.99)
        )


def test_single_fold_skips_stacking_and_uses_fallback_price(spark, tmp_path):
    scores = [(1, 0, *[2.0] * 5)]
    data_dir = write_tables(
        tmp_path,
        catalog_train=[(1, "", None, 5.0)],
        catalog_test=[(1, "", None)],
        oof_scores=scores,
        test_scores=scores,
    )
    assert ensembles.stack_meta_models(spark, data_dir).collect() == []
    assert ensembles.stacking_gain(spark, data_dir).collect() == []
    assert ensembles.stacked_submission(spark, data_dir).collect() == [(1, 19.99, True)]


def test_meta_model_outperforms_average_on_holdout_set(spark, small_dir):
    train, holdout = sorted(ensembles.holdout_stack_score(spark, small_dir).collect())
    assert holdout.n_samples / train.n_samples == pytest.approx(0.25, abs=0.01)
    assert holdout.stacked_smape < holdout.average_smape
