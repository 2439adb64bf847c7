"""Imputation and scaling for numeric features stored in a single array column."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    posexplode,
    stddev_pop,
    transform,
    when,
    zip_with,
)

from shelfprice.functions.columns import constant_array, finite_or_null
from shelfprice.operators.quantiles import compute_vector_quantiles


@dataclass(frozen=True)
class Imputer:
    """Replaces null, NaN and infinite values with a per-feature fill value."""

    fills: list[float]

    def apply(self, vector: Column) -> Column:
        fills = constant_array(self.fills)
        return zip_with(
            vector, fills, lambda value, fill: coalesce(finite_or_null(value), fill)
        )


@dataclass(frozen=True)
class Scaler:
    """Scales each feature as ``(value - centre) / spread``."""

    centres: list[float]
    spreads: list[float]

    def apply(self, vector: Column) -> Column:
        centres = constant_array(self.centres)
        spreads = constant_array(self.spreads)
        return transform(
            vector, lambda value, index: (value - centres[index]) / spreads[index]
        )


def fit_median_imputer(rows: DataFrame, vector: Column, width: int) -> Imputer:
    """Fit an imputer to the exact median of each feature's finite values, or 0 if it has none."""
    medians = compute_vector_quantiles(rows, vector, width, [0.5])
    return Imputer([median.values[0] or 0.0 for median in medians])


def fit_robust_scaler(rows: DataFrame, vector: Column, width: int) -> Scaler:
    """Fit a scaler to the exact median and interquartile range. An IQR of 0 is replaced by 1."""
    quartiles = [
        result.values if result.count else [0.0] * 3
        for result in compute_vector_quantiles(rows, vector, width, [0.25, 0.5, 0.75])
    ]
    return Scaler(
        [median for _, median, _ in quartiles],
        [(q3 - q1) or 1.0 for q1, _, q3 in quartiles],
    )


def fit_standard_scaler(rows: DataFrame, vector: Column, width: int) -> Scaler:
    """Fit a scaler to the mean and population standard deviation.

    Values must be finite. Constant features are divided by 1.
    """
    stddev = when(F.min("value") < F.max("value"), stddev_pop("value")).otherwise(1.0)
    values_df = rows.select(posexplode(vector).alias("place", "value"))
    centres, spreads = [0.0] * width, [1.0] * width
    for index, mean, spread in (
        values_df.groupBy("place").agg(avg("value"), stddev).collect()
    ):
        centres[index], spreads[index] = mean, spread or 1.0
    return Scaler(centres, spreads)


def robust_scale(train_df: DataFrame, vector: Column, width: int) -> Column:
    """Impute ``vector`` with the training medians, then scale by median and interquartile range."""
    imputed = fit_median_imputer(train_df, vector, width).apply(vector)
    return fit_robust_scaler(train_df, imputed, width).apply(imputed)


def standardize(train_df: DataFrame, vector: Column, width: int) -> Column:
    """Impute ``vector`` with the training medians, then scale to zero mean and unit variance."""
    imputed = fit_median_imputer(train_df, vector, width).apply(vector)
    return fit_standard_scaler(train_df, imputed, width).apply(imputed)
