"""Summary reports with a fixed set of output rows, each aggregated in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline_outer,
    lit,
    sqrt,
    stddev_samp,
    var_samp,
    when,
)

from shelfprice.functions.columns import constant_array, ratio_or_zero, record
from shelfprice.functions.prices import band_names, price_band
from shelfprice.operators.quantiles import compute_vector_quantiles


def aggregate_to_rows(df: DataFrame, summaries: Sequence[Column]) -> DataFrame:
    """Return one row per struct of aggregates. Unlike ``groupBy``, this keeps zero-count rows."""
    return df.agg(array(*summaries).alias("summaries")).select(
        inline_outer("summaries")
    )


def compute_band_histogram(df: DataFrame, edges: Sequence[int]) -> DataFrame:
    """Compute the row count and percentage of all rows for each ``price`` band."""

    def summarize_band(band: str) -> Column:
        band_count = count_if(col("band") == band)
        share_pct = ratio_or_zero(100 * band_count, count("*"))
        return record(band=lit(band), n_products=band_count, share_pct=share_pct)

    banded_df = df.withColumn("band", price_band(col("price"), edges))
    return aggregate_to_rows(
        banded_df, [summarize_band(band) for band in band_names(edges)]
    )


def compute_summary_statistics(
    df: DataFrame, series: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Return one row of sample moments and exact quartiles per named series, excluding nulls."""
    values = array(*series.values())
    quartiles = compute_vector_quantiles(df, values, len(series), [0.25, 0.5, 0.75])

    def summarize_series(name: str, column: Column, quartile_values: Column) -> Column:
        n = count(column)
        min_value = F.min(column)
        max_value = F.max(column)
        # Spark computes population skewness; adjust it to the sample estimate.
        skewness = F.skewness(column) * sqrt(n * (n - 1.0)) / (n - 2)
        return record(
            **{label_col: lit(name)},
            n=n,
            n_excluded=count("*") - n,
            mean=avg(column),
            std=stddev_samp(column),
            variance=var_samp(column),
            skewness=when(n < 3, None)
            .when(min_value == max_value, 0.0)
            .otherwise(skewness),
            minimum=min_value,
            q25=quartile_values[0],
            median=quartile_values[1],
            q75=quartile_values[2],
            maximum=max_value,
        )

    summaries = [
        summarize_series(name, column, constant_array(result.values))
        for (name, column), result in zip(series.items(), quartiles, strict=True)
    ]
    return aggregate_to_rows(df, summaries)
