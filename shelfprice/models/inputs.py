"""Sparse model inputs: ascending ``columns`` and their ``values``. Omitted features are 0."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    size,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from shelfprice.functions.columns import array_sum, constant_array, let, record


def from_dense(values: Column, width: int) -> Column:
    return record(columns=constant_array(range(width), "int"), values=values)


def to_entries(inputs: Column) -> Column:
    """Convert sparse inputs to an array of (``column``, ``value``) structs."""
    return zip_with(
        inputs["columns"], inputs["values"], lambda i, x: record(column=i, value=x)
    )


def from_entries(entries: Column) -> Column:
    return let(
        entries, lambda pairs: record(columns=pairs["column"], values=pairs["value"])
    )


def dot(inputs: Column, weights: Sequence[float]) -> Column:
    coefs = constant_array(weights)
    return array_sum(
        zip_with(inputs["columns"], inputs["values"], lambda i, x: coefs[i] * x)
    )


def select_features(inputs: Column, columns: Sequence[int], width: int) -> Column:
    """Select the ascending ``columns`` from ``width`` features and reindex them from 0."""
    if len(columns) == width:
        return inputs
    new_indices = {column: index for index, column in enumerate(columns)}
    lookup = constant_array([new_indices.get(column) for column in range(width)], "int")
    remapped = transform(
        to_entries(inputs), lambda e: e.withField("column", lookup[e["column"]])
    )
    return from_entries(F.filter(remapped, lambda entry: entry["column"].isNotNull()))


def to_vector(input_col: str, width: int) -> Column:
    """Convert ``input_col`` to a Spark ML vector, sparse unless all features are present."""
    inputs = col(input_col)
    fields = record(
        type=lit(0), size=lit(width), indices=inputs["columns"], values=inputs["values"]
    )
    # Parsing JSON is the only built-in way to create a sparse vector without a Python UDF.
    sparse = from_json(
        to_json(record(vector=fields)), StructType().add("vector", VectorUDT())
    )
    is_dense = size(inputs["values"]) == width
    return when(is_dense, array_to_vector(inputs["values"])).otherwise(sparse["vector"])
