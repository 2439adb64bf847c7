"""Bootstrap confidence intervals and random baselines for evaluation metrics.

All random draws are hashes of the data, so results are deterministic across reruns and retries.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    inline,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from shelfprice.functions import metrics
from shelfprice.functions.columns import clip, is_finite
from shelfprice.operators.evaluation import get_price_columns
from shelfprice.operators.ranking import with_shuffled_position
from shelfprice.session import SEED, task_slots

# Pairs with identical errors are distributed across tasks in chunks of this size.
RESAMPLE_CHUNK_SIZE = 10_000

# P(X <= 0), P(X <= 1), ... for a Poisson variable with mean 1.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def bootstrap_smape(
    pairs_df: DataFrame,
    n_resamples: int = 200,
    confidence_level: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute each run's floored SMAPE with a Poisson bootstrap percentile interval.

    Each resample weights every pair by a Poisson(1) draw. This needs no coordination between
    tasks, and all resamples are aggregated in one pass without being materialized.
    """
    error, count = col("error"), col("count")
    errors_df = pairs_df.withColumn(
        "error", metrics.floored_symmetric_error(*get_price_columns())
    )
    error_counts = errors_df.groupBy("run_name", "error").count()
    # Duplicate pairs must be sampled independently, so each gets its own index to hash.
    chunk_end = least(col("first") + RESAMPLE_CHUNK_SIZE - 1, count)
    indexed_df = (
        error_counts.withColumn(
            "first", explode(sequence(lit(1), count, lit(RESAMPLE_CHUNK_SIZE)))
        )
        .repartition(task_slots(pairs_df.sparkSession), "run_name", "error", "first")
        .withColumn("copy", explode(sequence("first", chunk_end)))
        .select("run_name", error, xxhash64(lit(seed), error, "copy").alias("identity"))
    )
    weight = _sample_poisson(xxhash64("identity", "resample"))
    resample_means = (
        indexed_df.withColumn("resample", explode(sequence(lit(1), lit(n_resamples))))
        .withColumn("times", weight)
        .groupBy("run_name", "resample")
        .agg(try_divide(F.sum(col("times") * error), F.sum("times")).alias("mean"))
    )
    tail_prob = (1 - confidence_level) / 2
    intervals = resample_means.groupBy("run_name").agg(
        clip(percentile("mean", tail_prob), 0.0, 200.0).alias("smape_low"),
        clip(percentile("mean", 1 - tail_prob), 0.0, 200.0).alias("smape_high"),
    )
    point_estimates = error_counts.groupBy("run_name").agg(
        F.sum(count).alias("n_samples"),
        (F.sum(count * error) / F.sum(count)).alias("smape"),
    )
    return point_estimates.join(intervals, "run_name")


def sample_prices(
    df: DataFrame, pool_df: DataFrame, row_key: Column, seed: int
) -> DataFrame:
    """Add a ``predicted`` price to each row, sampled uniformly from the rows of ``pool_df``."""
    indexed_df = with_shuffled_position(
        pool_df.select("sample_id", "price"), "sample_id", seed=seed
    )
    position = pmod(xxhash64(lit(seed), row_key), lit(max(pool_df.count(), 1)))
    return (
        df.withColumn("position", position)
        .join(
            indexed_df.select("position", col("price").alias("predicted")), "position"
        )
        .drop("position")
    )


def compute_random_baseline_smape(
    train_df: DataFrame, truth_df: DataFrame, n_trials: int = 10, seed: int = SEED
) -> DataFrame:
    """Compute the SMAPE per ``trial`` of predicting a random training price for every product."""
    has_finite_price = is_finite(col("price"))
    trials_df = truth_df.filter(has_finite_price).select(
        "sample_id",
        col("price").alias("actual"),
        explode(sequence(lit(1), lit(n_trials))).alias("trial"),
    )
    predictions = sample_prices(
        trials_df, train_df.filter(has_finite_price), struct("sample_id", "trial"), seed
    )
    trial_scores = predictions.groupBy("trial").agg(
        F.count("*").alias("n_samples"),
        metrics.smape_floor(*get_price_columns()).alias("smape"),
    )
    summary_df = trial_scores.agg(
        collect_list(struct("*")).alias("trials"), avg("smape").alias("mean_smape")
    )
    return summary_df.select(inline("trials"), "mean_smape")


def _sample_poisson(random_bits: Column) -> Column:
    """Convert a uniform 64-bit integer to a Poisson(1) count by inverse transform sampling."""
    return sum(
        (random_bits > int((cum_prob - 0.5) * 2**64)).cast("int")
        for cum_prob in _POISSON_CDF
    )
