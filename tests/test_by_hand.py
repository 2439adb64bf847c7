"""Test jobs against hand-computed expected values on a small synthetic dataset."""

import math

import pytest

from shelfprice.cli import discover_jobs
from shelfprice.plans.evaluation import evaluate_files
from tests.support import INF, NAN, write_tables

LONG_TITLE = "red red kettle, of sturdy steel"

TABLES = {
    "catalog_train": [
        (1, "Green tea 500 ml, pack of 4, by Acme", None, 10.0),
        (2, "Deluxe toy teapot, a TOY for tea time. 2 kg", None, 30.0),
        (3, None, None, 5.0),
        (4, "hot sauce for green tea", None, NAN),
    ],
    "catalog_test": [
        (11, "Tea for green tea", None),
        (12, "\xa0", None),
        (13, None, None),
    ],
    "word_lists": [
        ("category", "Toys", 1, "Toy"),
        ("category", "Food", 2, "tea"),
        ("category", "Food", 2, "TEA"),
        ("category", "Food", 2, "hot sauce"),
        ("category", "Food", 2, "pot"),
        ("stop", "english", 1, "For"),
    ],
    "image_files": [(1, "a", b"x"), (2, "b", b""), (11, "c", b"x"), (99, "d", b"x")],
    "text_embeddings": [
        (1, [0.5] * 32),
        (2, [0.5] * 31),
        (3, [0.0] * 32),
        (11, [NAN] * 32),
    ],
    "listings": [
        (1, LONG_TITLE, None, None, "b", "home", 1.0, 5.0, None, 2.0),
        (2, "red" + " " * 9, None, None, "B", "home", 2.0, 5.0, None, 0.0),
        (3, None, None, None, None, "home", 9.0, 5.0, None, 2.0),
        (4, None, None, None, "unknown", None, NAN, 5.0, None, 2.0),
        (5, None, None, "", "new", "home", 12.0, INF, 3.0, None),
    ],
    "true_prices": [(11, 10.0), (12, None), (50, 1.0)],
    "run_predictions": [
        *(("good", sample_id, 1.0) for sample_id in (11, 12, 13)),
        *(
            ("bad", *row)
            for row in [(11, 0.0), (11, 2.0), (77, NAN), (77, 1.0), (None, 1.0)]
        ),
    ],
    "test_scores": [
        (11, 0, 1.0, 4.0, None, 100.0, NAN),
        (11, 0, 1.0, 4.0, None, 100.0, NAN),
        (11, 1, 3.0, None, None, None, None),
        (12, 0, -1.0, None, None, None, None),
        (99, 0, 1.0, 1.0, 1.0, 1.0, 1.0),
    ],
}

# Document frequencies in the four training texts: 3 for "tea", 2 for "green" and "green tea".
TEA = 2 * (math.log(5 / 4) + 1)
GREEN = math.log(5 / 3) + 1
TEA_NORM = math.hypot(TEA, GREEN, GREEN)

# Document frequencies in the four training titles: 2 for "red", 1 for every other word.
RED = 2 * (math.log(5 / 3) + 1)
OTHER = math.log(5 / 2) + 1
TITLE_NORM = math.hypot(RED, 2 * OTHER)

# After median imputation, the training values of feature1 are 1, 2, 9 and 2. Their quartiles are
# 1.75, 2 and 3.75, their mean is 3.5 and their variance is 10.25.
FEATURE1 = dict(enumerate([1, 2, 9, 2, 12], 1))
STANDARDIZED_FEATURE1 = {
    key: (value - 3.5) / math.sqrt(10.25) for key, value in FEATURE1.items()
}


@pytest.fixture(scope="module")
def hand_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("hand"), **TABLES)


def test_evaluate_files_joins_on_custom_id_column(spark, tmp_path):
    (tmp_path / "guess.csv").write_text("code,price\nB01,30\nB02,5\nB09,1\n")
    (tmp_path / "truth.csv").write_text("price,code\n10,B01\n5,B02\n7,B03\n")
    paths = (f"{tmp_path}/{name}.csv" for name in ("guess", "truth"))
    (row,) = evaluate_files(spark, *paths, id_column="code").collect()
    assert (row.n_samples, row.n_missing, row.n_extra, row.smape, row.mae) == (
        2,
        1,
        1,
        50,
        10,
    )
