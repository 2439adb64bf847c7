"""Builders for the three feature tables extracted from ``catalog_content``.

Each function keeps ``passthrough_cols`` and appends its feature columns. Unless the keyword
dictionary is large, these are plain projections, so they also work on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, length, lit, trim

from shelfprice.functions import attributes, text, text_statistics, wording
from shelfprice.functions.columns import alias_columns
from shelfprice.functions.measurements import MEASUREMENTS, measurements, unit_totals
from shelfprice.operators.keywords import with_category

BASIC_NUMERIC_COLUMNS = (
    "pack_quantity",
    "text_len",
    "num_words",
    "avg_word_len",
    "num_digits",
    "num_upper",
    "num_lower",
)
ATTRIBUTE_COLUMNS = (
    "stated_value",
    "stated_unit",
    "length",
    "width",
    "height",
    "volume",
    "brand",
    "material",
    "weight_kg",
    "category",
    "premium_score",
    "text_length",
    "word_count",
    "bullet_count",
    "description_length",
    "item_name_length",
    "feature_count",
)
ATTRIBUTE_CATEGORICAL_COLUMNS = ("stated_unit", "brand", "material", "category")
ATTRIBUTE_NUMERIC_COLUMNS = tuple(
    name for name in ATTRIBUTE_COLUMNS if name not in ATTRIBUTE_CATEGORICAL_COLUMNS
)

# Fill value for a dimension or weight that is missing from the text.
MISSING_VALUE_SENTINEL = -1.0


def build_basic_features(
    products_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Extract the title, description, cleaned text, text statistics, pack quantity and brand."""
    content = col("catalog_content")
    title = col("title")
    description = col("description")
    all_text = col("all_text")
    return (
        products_df.withColumns(
            {
                "title": text.title(content),
                "description": text.extract_description(content),
            }
        )
        .withColumn(
            "all_text", concat_ws(" ", text.clean(title), text.clean(description))
        )
        .select(
            *passthrough_cols,
            title,
            description,
            all_text,
            attributes.pack_quantity(content).alias("pack_quantity"),
            attributes.brand(content).alias("brand"),
            length(all_text).alias("text_len"),
            text_statistics.word_count(trim(all_text)).alias("num_words"),
            text_statistics.mean_word_length(trim(all_text)).alias("avg_word_len"),
            text_statistics.digit_count(all_text).alias("num_digits"),
            text_statistics.upper_count(concat(title, description)).alias("num_upper"),
            text_statistics.lower_count(all_text).alias("num_lower"),
        )
    )


def build_attribute_features(
    products_df: DataFrame,
    key_cols: Sequence[str],
    keywords_df: DataFrame,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Extract attributes, keyword category and section sizes, with defaults for missing values."""
    content = col("catalog_content")
    extracted_df = products_df.select(
        *key_cols,
        *passthrough_cols,
        content,
        attributes.extract_value(content).alias("stated_value"),
        attributes.extract_unit(content).alias("stated_unit"),
        attributes.dimensions(content).alias("box"),
        attributes.extended_brand(content).alias("brand"),
        attributes.material(content).alias("material"),
        attributes.weight_kg(content).alias("weight_kg"),
        wording.premium_score(content).alias("premium_score"),
        *alias_columns(text_statistics.section_statistics(content)),
    )
    filled_df = extracted_df.select("*", "box.*").fillna(
        MISSING_VALUE_SENTINEL, ["length", "width", "height", "weight_kg"]
    )
    retained_cols = [
        *passthrough_cols,
        *(name for name in ATTRIBUTE_COLUMNS if name != "category"),
    ]
    return with_category(filled_df, key_cols, keywords_df, retained_cols).select(
        *key_cols, *passthrough_cols, *ATTRIBUTE_COLUMNS
    )


def build_measurement_features(
    products_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Extract measurements, unit totals, text statistics, keyword flags and number statistics."""
    content = col("catalog_content")
    measurements_col = col("measured")
    struct_cols = {
        "measured": measurements(content),
        "flags": wording.keyword_flags(content),
        "numbers": text_statistics.number_summary(text_statistics.numbers(content)),
    }
    return products_df.withColumns(struct_cols).select(
        *passthrough_cols,
        *(
            coalesce(measurements_col[name], lit(0.0)).alias(name)
            for name in MEASUREMENTS
        ),
        *alias_columns(text_statistics.character_statistics(content)),
        "flags.*",
        "numbers.*",
        *alias_columns(unit_totals(measurements_col)),
    )
