import numpy as np
import pytest

from shelfprice.llm.jobs import predict_languages
from shelfprice.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    select_mixture,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": "ka lo mi ru te sa",
    "bb": "sch ung ber ich öt zw",
    "cc": "ção nh qu ém ju gã",
}


def generate_language_text(lang, n_words, seed=0):
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(lang, 200, n), lang)
        for n, lang in enumerate([*SYLLABLES] * 20, 1)
    ]
    rows += [
        (100, None, "dd"),
        (101, "unlabelled", None),
        (None, generate_language_text("aa", 9), "aa"),
    ]
    return fit_language_model(
        with_conflicting_columns(create_documents_df(spark, rows))
    )


def run_language_id(spark, model, texts):
    documents_df = with_conflicting_columns(create_documents_df(spark, texts))
    return identify_languages(documents_df, model).orderBy("doc_id").collect()


def test_estimates_language_proportions_of_multilingual_documents(spark, model):
    texts = [
        generate_language_text("bb", 300).upper(),
        f"{generate_language_text('aa', 90)} {generate_language_text('cc', 210)}",
        f"{generate_language_text('aa', 500)}\n{generate_language_text('bb', 300)}\n{generate_language_text('cc', 200)}",
        f"{generate_language_text('aa', 150)} schungberich {generate_language_text('aa', 150)}",
        f"{generate_language_text('aa', 200_000)} {generate_language_text('bb', 300_000)}",
    ]
    result = run_language_id(spark, model, texts)
    expected_languages = [
        ["bb"],
        ["cc", "aa"],
        ["aa", "bb", "cc"],
        ["aa"],
        ["bb", "aa"],
    ]
    expected_proportions = [[1], [0.7, 0.3], [0.5, 0.3, 0.2], [1], [0.6, 0.4]]
    assert model.languages == ["aa", "bb", "cc"]
    assert [row.languages for row in result] == expected_languages
    for row, expected in zip(result, expected_proportions, strict=True):
        assert row.proportions == pytest.approx(expected, abs=0.01)
        assert (row.lang_pred, row.score) == (
            row.languages[0],
            pytest.approx(row.proportions[0]),
        )


def test_selects_max_likelihood_mixture_only_if_gain_exceeds_penalty():
    rng = np.random.default_rng(0)
    likelihoods = rng.uniform(0.01, 0.2, (3, 400))
    likelihoods[0, :300] += 1
    likelihoods[2, 300:] += 1
    grid = np.linspace(0, 1, 1001)[:, None]
    log_likelihoods = np.log(grid * likelihoods[0] + (1 - grid) * likelihoods[2]).sum(
        axis=1
    )
    best_weight = grid[log_likelihoods.argmax(), 0]
    gain = log_likelihoods.max() - log_likelihoods[-1] - np.log(400) / 2

    def fit_proportions(penalty):
        return select_mixture(likelihoods, np.array([400]), penalty)[:, 0]

    assert fit_proportions(gain - 1) == pytest.approx(
        [best_weight, 0, 1 - best_weight], abs=0.005
    )
    assert fit_proportions(gain + 1).tolist() == [1, 0, 0]


def test_handles_edge_case_texts(spark, model):
    result = run_language_id(
        spark, model, ["12 + 34 = 46 …", *EDGE_CASE_TEXTS, "жук ищет щавель " * 20]
    )
    assert [(row.lang_pred, row.score, row.languages) for row in result[:4]] == [
        ("und", 0, [])
    ] * 4
    assert all(row.lang_pred in SYLLABLES and 0 <= row.score <= 1 for row in result[4:])
    assert result[-1].score == 0 and result[-1]["a.b"] == "extra"


def test_breaks_ties_by_language_name(spark):
    train_df = create_documents_df(
        spark,
        [
            (1, generate_language_text("aa", 99), "second"),
            (2, generate_language_text("aa", 99), "first"),
        ],
    )
    (result,) = run_language_id(
        spark, fit_language_model(train_df), [generate_language_text("aa", 20)]
    )
    assert (result.lang_pred, result.score) == ("first", pytest.approx(0.5))


def test_filter_returns_passing_rows_unchanged(spark, model):
    rows = [
        (1, generate_language_text("aa", 30)),
        (1, generate_language_text("aa", 30)),
        (2, None),
        (3, "жук ищет щавель"),
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    assert (
        filter_by_language_score(documents_df, model).collect()
        == documents_df.filter("doc_id = 1").collect()
    )


def test_filter_keeps_mixture_of_known_languages_and_evaluates_udf_once(spark, model):
    trilingual = "\n".join(generate_language_text(lang, 100) for lang in SYLLABLES)
    mostly_unknown = f"{generate_language_text('aa', 40)} {generate_language_text('bb', 40)} {'жук ищет щавель ' * 60}"
    filtered_df = filter_by_language_score(
        create_documents_df(spark, [trilingual, mostly_unknown]), model
    )
    assert filtered_df._jdf.queryExecution().sparkPlan().toString().count("guess(") == 1
    assert [row.text for row in filtered_df.collect()] == [trilingual]


def test_handles_empty_training_and_prediction_input(spark, model):
    assert run_language_id(spark, model, []) == []
    empty_model = fit_language_model(create_documents_df(spark, []))
    assert [
        (row.lang_pred, row.score)
        for row in run_language_id(spark, empty_model, ["word"])
    ] == [("und", 0)]


def test_held_out_accuracy(spark, small_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(small_dir, "documents")}
    predictions = predict_languages(spark, small_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and 0.15 < len(is_correct) / len(predictions) < 0.25
    )
    assert np.mean(is_correct) > 0.98
