"""Tests for the text extraction functions, using synthetic product descriptions."""

import random
import re
import time

import pytest
from pyspark.sql.functions import col

from shelfprice.functions import attributes, text
from shelfprice.operators import catalog_features
from shelfprice.sources.tables import create_small_table


def apply_to_texts(spark, column_fn, texts):
    df = create_small_table(spark, [(value,) for value in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_long_repetitive_text_is_fully_scanned_without_catastrophic_backtracking(spark):
    fillers = ["7", " ", "a", "1.", "1 x ", "length: 1 width: 2 ", "by "]
    texts = [
        (i, filler * 30_000 + "; pack of 6; 3 kg") for i, filler in enumerate(fillers)
    ]
    products_df = create_small_table(
        spark, texts, "sample_id long, catalog_content string"
    )
    content = col("catalog_content")
    start_time = time.monotonic()
    basic_rows = catalog_features.build_basic_features(products_df, []).collect()
    measurement_rows = catalog_features.build_measurement_features(
        products_df, []
    ).collect()
    attribute_rows = products_df.select(
        attributes.weight_kg(content),
        attributes.dimensions(content),
        attributes.material(content),
    ).collect()
    assert time.monotonic() - start_time < 60
    assert {row.pack_quantity for row in basic_rows} == {6}
    assert (
        {row.weight_kg for row in measurement_rows}
        == {row[0] for row in attribute_rows}
        == {3.0}
    )


def test_labelled_dimensions_match_backtracking_reference_regex(spark):
    rng, amount = random.Random(5), r"\s*([0-9.]++)"
    reference_regex = re.compile(rf"length:{amount}.*?width:{amount}.*?height:{amount}")
    labels = ["length:", "width:", "height:"]
    separators = ["", " ", " ", "\n", " ?"]

    def make_phrase(number):
        return f"{rng.choice(labels)}{rng.choice(separators)}{number}{rng.choice(separators)}"

    texts = ["".join(map(make_phrase, range(1, 12))) for _ in range(3000)]
    for content, dimensions in apply_to_texts(
        spark, attributes.dimensions, texts
    ).items():
        match = reference_regex.search(content)
        assert dimensions[:3] == (
            tuple(map(float, match.groups())) if match else (None,) * 3
        )

    start_time = time.monotonic()
    long_text = "length: 1 width: 2 " * 30_000 + "\nheight: 3"
    assert (
        apply_to_texts(spark, attributes.dimensions, [long_text])[long_text].volume
        == -1
    )
    assert time.monotonic() - start_time < 10
