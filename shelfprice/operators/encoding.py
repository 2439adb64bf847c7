"""Encoders for categorical columns of any cardinality.

Category mappings stay in DataFrames and are joined with ``skew_aware_join``, which handles both high
cardinality and skewed categories. Matching is exact: case and whitespace are significant.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnan,
    length,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField

from shelfprice.functions.columns import constant_array, record
from shelfprice.operators.joins import fits_broadcast, skew_aware_join
from shelfprice.operators.ranking import with_sorted_position
from shelfprice.operators.summaries import aggregate_to_rows
from shelfprice.session import materialize

# Null placeholders for label encoding and for all other encodings, respectively.
UNKNOWN_LABEL = "Unknown"
UNKNOWN_LEVEL = "unknown"

# String columns with a mean length above this are treated as free text.
MAX_CATEGORY_LENGTH = 20


def level(column: str) -> Column:
    return coalesce(col(column), lit(UNKNOWN_LEVEL))


def infer_column_roles(df: DataFrame, exclude_cols: Sequence[str]) -> DataFrame:
    """Profile string and numeric columns in one scan: ``role``, ``mean_length``, ``n_missing``."""

    def profile_column(field: StructField) -> Column:
        values = col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            mean_length = avg(length(values))
            is_missing = values.isNull()
            role = when(mean_length > MAX_CATEGORY_LENGTH, "text").otherwise(
                "categorical"
            )
        else:
            mean_length = lit(None).cast("double")
            is_missing = values.isNull() | isnan(values)
            role = lit("numeric")
        return record(
            column_name=lit(field.name),
            role=role,
            mean_length=mean_length,
            n_missing=count_if(is_missing),
        )

    profiles = [
        profile_column(field)
        for field in df.schema
        if field.name not in exclude_cols
        and isinstance(field.dataType, (StringType, NumericType))
    ]
    if not profiles:
        raise ValueError("the table has no string or number column to learn from")
    return aggregate_to_rows(df, profiles)


def fit_label_encoding(df: DataFrame, column: str) -> DataFrame:
    """Map each category to ``<column>_code``, its zero-based index in code point order.

    Nulls are represented by "Unknown", which gets a code even if the column has no nulls.
    """
    unknown_df = df.sparkSession.range(1, numPartitions=1).select(lit(UNKNOWN_LABEL))
    categories_df = df.select(column).dropna().union(unknown_df).distinct()
    indexed_df = with_sorted_position(categories_df, [column])
    return materialize(
        indexed_df.select(column, col("position").alias(f"{column}_code"))
    )


def with_label_encoding(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls in ``column`` with "Unknown" and add the codes from ``fit_label_encoding``."""
    return skew_aware_join(
        df.fillna(UNKNOWN_LABEL, [column]), fit_label_encoding(df, column), column
    )


def fit_one_hot_indices(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each category a one-hot index, in column order and then code point order."""
    row_categories = array(*map(level, columns)).cast("array<string>")
    categories_df = train_df.select(
        posexplode(row_categories).alias("_place", "_level")
    )
    return materialize(
        with_sorted_position(categories_df.distinct(), ["_place", "_level"]).drop(
            "group_size"
        )
    )


def apply_one_hot_indices(
    df: DataFrame, indices_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_slot`` from ``fit_one_hot_indices``; unseen categories get null."""
    can_broadcast = fits_broadcast(indices_df)
    for column_index, column in enumerate(columns):
        mapping_df = indices_df.filter(col("_place") == column_index).select(
            "_level", "position"
        )
        mapping_df = mapping_df.withColumnRenamed("position", f"{column}_slot")
        if can_broadcast:
            df = df.join(broadcast(mapping_df), level(column) == col("_level"), "left")
            df = df.drop("_level")
        else:
            df = _join_on_level(df, column, mapping_df)
    return df


def with_one_hot_indices(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_slot``, the active one-hot index, and ``n_slots``, the vector length.

    Categories not seen in training get a null index, which represents all zeros.
    """
    indices_df = fit_one_hot_indices(train_df, columns)
    return apply_one_hot_indices(df, indices_df, columns).withColumn(
        "n_slots", lit(indices_df.count()).cast("long")
    )


def with_frequency_encoding(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_count`` and ``<column>_share``, the category's frequency in ``train_df``."""
    n_train = max(train_df.count(), 1)
    for column in columns:
        count_col = f"{column}_count"
        counts_df = train_df.groupBy(level(column).alias("_level")).agg(
            count("*").alias(count_col)
        )
        df = _join_on_level(df, column, materialize(counts_df)).fillna(0, [count_col])
        df = df.withColumn(f"{column}_share", col(count_col) / n_train)
    return df


def with_target_encoding(
    df: DataFrame,
    columns: Sequence[str],
    n_folds: int,
    smoothing: float = 10.0,
    min_count: int = 5,
) -> DataFrame:
    """Add ``<column>_encoded``, the category's mean ``label`` smoothed towards the global mean.

    Training rows have a ``fold`` and are encoded out-of-fold. Rows with a null fold are encoded
    from all training rows. Categories with fewer than ``min_count`` rows get the global mean.
    """
    train_df = df.filter(col("fold").isNotNull())
    # Entry i excludes fold i; the last entry includes all folds.
    labels = [
        when(col("fold") != excluded_fold, col("label"))
        for excluded_fold in range(n_folds + 1)
    ]
    global_means = constant_array(train_df.agg(*map(avg, labels)).first())
    smoothed_means = [
        when(
            count(label) >= min_count,
            (F.sum(label) + smoothing * global_means[excluded_fold])
            / (count(label) + smoothing),
        )
        for excluded_fold, label in enumerate(labels)
    ]
    fold_index = coalesce("fold", lit(n_folds))
    for column in columns:
        means_df = train_df.groupBy(level(column).alias("_level")).agg(
            array(*smoothed_means).alias("_means")
        )
        encoded = coalesce(col("_means")[fold_index], global_means[fold_index])
        df = _join_on_level(df, column, materialize(means_df))
        df = df.withColumn(f"{column}_encoded", encoded).drop("_means")
    return df


def _join_on_level(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    return skew_aware_join(
        df.withColumn("_level", level(column)), mapping_df, "_level"
    ).drop("_level")
