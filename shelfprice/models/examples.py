"""Training data and its partitioning across tasks."""

import math
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfprice.session import cached

# At each tree level, every task sends a histogram of all features, which costs about as much as
# processing this many rows.
HISTOGRAM_ROWS = 4000
MAX_ROWS_PER_TASK = 200_000

# A random forest task sends one such histogram for each of a tree's thousands of nodes, regardless
# of partition size. It takes about this many rows to amortize that overhead.
FOREST_ROWS_PER_TASK = 400_000


class TrainingData(NamedTuple):
    """Training ``rows`` with a ``label`` and sparse ``inputs`` over ``width`` features.

    The optional ``validation`` rows have the same schema and may only be used for early stopping.
    ``fits_at_once`` is the number of concurrent fits sharing the cluster, including this one.
    """

    width: int
    rows: DataFrame
    validation: DataFrame | None = None
    fits_at_once: int = 1


def training_tasks(n_rows: int) -> int:
    """Return a task count that balances the cost of scanning rows against merging histograms."""
    return math.ceil(
        max(2, math.sqrt(n_rows / HISTOGRAM_ROWS), n_rows / MAX_ROWS_PER_TASK)
    )


def forest_task_count(n_rows: int) -> int:
    """Return the equivalent of ``training_tasks`` for deep trees."""
    return math.ceil(max(2, n_rows / FOREST_ROWS_PER_TASK))


def cache_deterministic_layout(
    df: DataFrame, key: str, n_partitions: int
) -> AbstractContextManager[DataFrame]:
    """Cache ``df`` with deterministic partitioning and row order. ``key`` must be unique.

    Trees sample rows by partition and position, so this makes a fit reproducible on any cluster.
    Filtering preserves the layout, so all folds can share it.
    """
    return cached(df.repartition(n_partitions, key).sortWithinPartitions(key))
