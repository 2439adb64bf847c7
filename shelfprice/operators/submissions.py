"""Validate and repair prediction files: each product must appear once, with a positive price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, lit, when

from shelfprice.functions.columns import clip_lower, is_finite, alias_columns
from shelfprice.functions.prices import PRICE_FLOOR, price_or_default
from shelfprice.operators.evaluation import get_expected_predictions


def check_submissions(predictions: DataFrame, products: DataFrame) -> DataFrame:
    """Count each run's missing products, extra rows, duplicate IDs and invalid prices."""
    price = col("price")
    # Aggregate before joining so that each ID has one row per run, however often it is duplicated.
    id_counts = predictions.groupBy("run_name", "sample_id").agg(
        count("*").alias("rows"),
        count_if(~(is_finite(price) & (price > 0))).alias("bad"),
    )
    expected_ids = products.select("sample_id", lit(True).alias("wanted"))
    row_count = col("rows")
    violation_counts = {
        "n_missing": products.count() - count("wanted"),
        "n_extra": F.sum(when(col("wanted"), 0).otherwise(row_count)),
        "n_repeated": count(when(row_count > 1, col("sample_id"))),
        "n_bad_price": F.sum("bad"),
    }
    return (
        id_counts.join(expected_ids, "sample_id", "left")
        .groupBy("run_name")
        .agg(F.sum(row_count).alias("n_rows"), *alias_columns(violation_counts))
        .withColumn("is_valid", greatest(*violation_counts) == 0)
    )


def repair_predictions(predictions: DataFrame, products: DataFrame) -> DataFrame:
    """Return exactly one price per run and product.

    The price is the mean of the run's finite predictions for the product, clipped below at
    ``PRICE_FLOOR``, or the default price if there are none.
    """
    join_keys = ["run_name", "sample_id"]
    mean_prices = (
        predictions.filter(is_finite(col("price")))
        .groupBy(*join_keys)
        .agg(avg("price").alias("offer"))
    )
    return (
        get_expected_predictions(predictions, products)
        .join(mean_prices, join_keys, "left")
        .select(*join_keys, *price_or_default(clip_lower(col("offer"), PRICE_FLOOR)))
    )
