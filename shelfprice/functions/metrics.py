"""Error metrics as aggregate expressions, for use in any batch or streaming ``agg``.

Every metric skips rows where either price is null, and returns null if no rows remain.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count_if,
    lit,
    log1p,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from shelfprice.functions.columns import clip_lower
from shelfprice.functions.prices import PRICE_FLOOR

# A run meets the target if its SMAPE is below this threshold.
SMAPE_TARGET = 15.0

# Errors equal to this many decimals are tied; smaller differences come from summation order.
TIE_DECIMALS = 10


def symmetric_error(predicted: Column, actual: Column) -> Column:
    """Compute the per-row symmetric percentage error (0 to 200), or null if both prices are 0."""
    return 200 * try_divide(F.abs(predicted - actual), F.abs(predicted) + F.abs(actual))


def floored_symmetric_error(predicted: Column, actual: Column) -> Column:
    """Compute the symmetric error with both prices clipped to the price floor."""
    return symmetric_error(
        clip_lower(predicted, PRICE_FLOOR), clip_lower(actual, PRICE_FLOOR)
    )


def percentage_error(predicted: Column, actual: Column) -> Column:
    """Compute the per-row absolute percentage error, or null if the actual price is 0."""
    return 100 * try_divide(F.abs(predicted - actual), F.abs(actual))


def pair_count(predicted: Column, actual: Column) -> Column:
    """Count the rows where both prices are non-null."""
    return count_if(predicted.isNotNull() & actual.isNotNull())


def smape_raw(predicted: Column, actual: Column) -> Column:
    """Compute SMAPE on unclipped prices, skipping rows where both are 0."""
    return avg(symmetric_error(predicted, actual))


def smape_masked(predicted: Column, actual: Column) -> Column:
    """Compute SMAPE with negative predictions clipped to 0. Returns 0 if all pairs are (0, 0)."""
    smape = smape_raw(clip_lower(predicted, 0.0), actual)
    return when(pair_count(predicted, actual) > 0, coalesce(smape, lit(0.0)))


def smape_floor(predicted: Column, actual: Column) -> Column:
    """Compute SMAPE with both prices clipped to the price floor, so zero prices are not skipped."""
    return avg(floored_symmetric_error(predicted, actual))


def log_smape(predicted: Column, actual: Column) -> Column:
    """Compute SMAPE on ln(1 + price), with both prices first clipped to the price floor."""
    return smape_raw(
        *(log1p(clip_lower(price, PRICE_FLOOR)) for price in (predicted, actual))
    )


def mae(predicted: Column, actual: Column) -> Column:
    return avg(F.abs(predicted - actual))


def mape(predicted: Column, actual: Column) -> Column:
    return avg(percentage_error(predicted, actual))


def rmse(predicted: Column, actual: Column) -> Column:
    return sqrt(_mean_squared_error(predicted, actual))


def r2(predicted: Column, actual: Column) -> Column:
    """Compute the coefficient of determination, or null if all actual prices are equal."""
    paired_actual = when(predicted.isNotNull(), actual)
    unexplained_ratio = try_divide(
        _mean_squared_error(predicted, actual), var_pop(paired_actual)
    )
    return when(F.min(paired_actual) < F.max(paired_actual), 1 - unexplained_ratio)


def round_for_ranking(error: Column) -> Column:
    """Round ``error`` for use as a sort key, so that identical predictions tie."""
    return F.round(error, TIE_DECIMALS)


def _mean_squared_error(predicted: Column, actual: Column) -> Column:
    error = predicted - actual
    return avg(error * error)
