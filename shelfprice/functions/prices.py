"""Price label validation, log-scale conversion and bucketing into price bands."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expm1, lit, when

from shelfprice.functions.columns import clip_lower, finite_or_null, is_finite

# The minimum submitted price, and the fallback used when there is no prediction.
PRICE_FLOOR = 0.01
DEFAULT_PRICE = 19.99

# Log-scale scores at or above this threshold are treated as invalid model output.
MAX_LOG_SCORE = 100

# Lower edges of the price bands used for error reports and for histograms.
ERROR_BANDS = (0, 10, 25, 50, 100)
HISTOGRAM_BANDS = (0, 10, 20, 30, 50, 100)


def is_valid_price(price: Column) -> Column:
    """Check whether a price is a valid label: finite and non-negative."""
    return price.isNotNull() & (price >= 0) & (price < math.inf)


def valid_score_or_null(score: Column) -> Column:
    """Return the log-scale score if it is finite and below ``MAX_LOG_SCORE``, otherwise null."""
    return when((score > -math.inf) & (score < MAX_LOG_SCORE), score)


def price_from_score(score: Column) -> Column:
    """Convert a prediction of ln(1 + price) to a price, clipped to the price floor."""
    return clip_lower(expm1(score), PRICE_FLOOR)


def price_or_default(price: Column) -> list[Column]:
    """Return the ``price`` and ``is_fallback`` columns, using the default for null or non-finite prices."""
    return [
        coalesce(finite_or_null(price), lit(DEFAULT_PRICE)).alias("price"),
        (~is_finite(price)).alias("is_fallback"),
    ]


def band_names(edges: Sequence[int]) -> list[str]:
    return [
        f"{low}_{high}" for low, high in zip(edges, [*edges[1:], "up"], strict=True)
    ]


def price_band(price: Column, edges: Sequence[int]) -> Column:
    """Return the name of the half-open band containing ``price``; null if below all bands or not finite."""
    band = when(~is_finite(price), None)
    for low, name in reversed(list(zip(edges, band_names(edges), strict=True))):
        band = band.when(price >= low, name)
    return band
