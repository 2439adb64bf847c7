"""Prepare prices for training: filter invalid rows, handle outliers and add the log target."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, least, lit, log1p

from shelfprice.functions.columns import is_finite
from shelfprice.functions.prices import is_valid_price
from shelfprice.operators.quantiles import quantiles

log = logging.getLogger(__name__)

CAP_QUANTILE = 0.999


class PriceBounds(NamedTuple):
    """An inclusive range of acceptable prices; both bounds are None if there were no prices."""

    lower: float | None
    upper: float | None


def filter_valid_prices(rows: DataFrame) -> DataFrame:
    """Keep the rows usable for training: those with a finite, non-negative price."""
    return rows.filter(is_valid_price(col("price")))


def labelled(rows: DataFrame) -> DataFrame:
    """Keep the rows with a valid price and add ln(1 + price) as ``label``."""
    return filter_valid_prices(rows).withColumn("label", log1p("price"))


def cap_at_quantile(
    rows: DataFrame, column: Column, probability: float = CAP_QUANTILE
) -> Column:
    """Cap ``column`` at its exact quantile, computed over ``rows``."""
    (cap,) = quantiles(rows, column, [probability]).values
    return least(column, lit(cap))


def iqr_bounds(rows: DataFrame, multiplier: float = 1.5) -> PriceBounds:
    """Return the price bounds ``Q1 - multiplier * IQR`` and ``Q3 + multiplier * IQR``."""
    q1, q3 = quantiles(rows, col("price"), [0.25, 0.75]).values
    if q1 is None:
        return PriceBounds(None, None)
    return PriceBounds(q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1))


def percentile_bounds(
    rows: DataFrame, lower: float = 0.01, upper: float = 0.99
) -> PriceBounds:
    return PriceBounds(*quantiles(rows, col("price"), [lower, upper]).values)


OUTLIER_RULES = {"iqr": iqr_bounds, "percentile": percentile_bounds}


def remove_outliers(rows: DataFrame, bounds: PriceBounds) -> DataFrame:
    """Keep the rows priced within ``bounds``, and log how many finite prices fall outside."""
    price = col("price")
    in_bounds = price.between(lit(bounds.lower), lit(bounds.upper))
    n_total, n_kept = rows.agg(count_if(is_finite(price)), count_if(in_bounds)).first()
    n_removed = n_total - n_kept
    log.info(
        "removed %d of %d rows (%.2f%%)",
        n_removed,
        n_total,
        100 * n_removed / max(n_total, 1),
    )
    return rows.filter(in_bounds)
