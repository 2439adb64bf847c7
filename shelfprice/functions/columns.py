"""General helpers for building column expressions."""

import json
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def record(**fields: Column) -> Column:
    return struct(*alias_columns(fields))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it.

    Catalyst does not eliminate common subexpressions across conditional branches or lambda
    functions, so an expensive regex would otherwise be re-evaluated.
    """
    return transform(array(value), body)[0]


def constant_array(values: Sequence, element_type: str = "double") -> Column:
    """Build an array literal from one JSON string, since ``lit`` makes a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinities. Uses a range check to allow predicate pushdown."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    return when(F.abs(value) < math.inf, value)


def clip_lower(value: Column, floor: float) -> Column:
    """Clip ``value`` to a minimum of ``floor``. Unlike ``greatest``, this preserves nulls."""
    return when(value < floor, floor).otherwise(value)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of an array, or null if it is empty."""
    return try_divide(array_sum(values), size(values))
