"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate, its expected number of copies in the output. The rates minimise
relative entropy to sampling each document once, subject to every source reaching its target word
count. They have the form ``min(max_copies, exp(tilt * size))``, with one tilt per source
constraint. The tilts are found by minimising the convex dual with Newton's method, whose gradient
and curvature are aggregations over the corpus.

Long documents are therefore affected most: a downsampled source drops its longest documents first,
and an upsampled source repeats them first. As many documents as possible are sampled exactly once.
"""

import itertools
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    broadcast,
    col,
    count,
    exp,
    explode,
    floor,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from shelfprice.llm.arrays import run_offsets, run_sums, unpack_runs
from shelfprice.llm.numbering import with_group_rank
from shelfprice.llm.words import iter_slices, text_or_empty
from shelfprice.operators.joins import skew_aware_join, make_unique_column_name
from shelfprice.session import SEED, collect_small, materialize
from shelfprice.sources.tables import create_small_table

MAX_SOURCES = 1_000_000
MAX_NEWTON_STEPS = 200

SourceWeights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    documents: DataFrame, weights: SourceWeights, max_copies: int = 3
) -> DataFrame:
    """Compute each document's copy count so that the total word count is split by source weight.

    ``weights`` is either a mapping from source to weight, where missing sources default to 0, or a
    sequence assigned cyclically to the sources in code point order, nulls last. Each target is
    capped at ``max_copies`` times the source's size, and the excess is redistributed by weight.

    Returns ``doc_id``, ``size`` (word count), ``source_size``, ``target`` (the source's target word
    count), ``taken`` (words contributed to the mix), ``copies`` and ``rate``. ``copies`` is the
    floor or ceiling of ``rate``. Ties between documents with the same source and size are broken by
    a hash of the id, so results are deterministic.

    A null or empty text has size 0 and is sampled once if its source has a nonzero target. Null is
    treated as its own source. Rows with the same id, source and size get the same number of copies.
    Other columns are ignored, and empty input returns no rows.
    """
    keyed_df = materialize(documents.select("doc_id", _stratum_key().alias("cell")))
    planned_df = skew_aware_join(
        keyed_df, _build_sampling_plan(keyed_df, weights, max_copies), "cell"
    )
    size = col("cell.size")
    copies = _copy_count(col("plan"))
    return planned_df.select(
        "doc_id",
        size,
        "plan.source_size",
        "plan.target",
        (size * copies).alias("taken"),
        copies.alias("copies"),
        "plan.rate",
    )


def resample_documents(
    documents: DataFrame, weights: SourceWeights, max_copies: int = 3
) -> DataFrame:
    """Repeat each row, with all its columns, by the copy count from ``mix_sources``.

    The sampling plan has one row per source and size rather than per document. Texts are shuffled
    only if the plan is still too large to broadcast.
    """
    keyed_df = materialize(documents.select("doc_id", _stratum_key().alias("cell")))
    cell_col = make_unique_column_name("cell", documents)
    plan_col = make_unique_column_name("plan", documents)
    plan_df = _build_sampling_plan(keyed_df, weights, max_copies).toDF(
        cell_col, plan_col
    )
    join_keys_df = keyed_df.withColumnRenamed("cell", cell_col)
    planned_df = skew_aware_join(
        documents.withColumn(cell_col, _stratum_key()),
        plan_df,
        cell_col,
        backlog=join_keys_df,
    )
    resampled_df = planned_df.withColumn(
        plan_col, explode(array_repeat(lit(0), _copy_count(col(plan_col))))
    )
    return resampled_df.drop(cell_col, plan_col)


def compute_source_targets(
    sizes: np.ndarray, weights: np.ndarray, max_copies: int
) -> np.ndarray:
    """Allocate the total size by weight, redistributing any excess over ``max_copies * sizes``."""
    caps = max_copies * sizes.astype(float)
    is_capped = np.zeros(len(sizes), bool)
    while True:
        uncapped_weights = np.where(is_capped, 0, weights)
        targets = (
            uncapped_weights
            * (sizes.sum() - caps[is_capped].sum())
            / (uncapped_weights.sum() or 1)
        )
        if not (targets > caps).any():
            return np.where(is_capped, caps, targets)
        is_capped |= targets > caps


def _stratum_key() -> Column:
    """Return the (source, size) key of a stratum, or cell. Its documents share one sampling rate."""

    @arrow_udf("long")
    def word_count_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([_count_words(texts[s]) for s in iter_slices(texts)])
        )

    source = col("source").cast("string").alias("source")
    return struct(source, word_count_udf(text_or_empty()).alias("size"))


def _count_words(texts: pa.Array) -> np.ndarray:
    data, lengths = unpack_runs(texts, np.uint8)
    is_whitespace = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    follows_boundary = np.append(True, is_whitespace)
    follows_boundary[run_offsets(lengths)] = True
    return run_sums(follows_boundary[:-1] & ~is_whitespace, lengths, np.int32).astype(
        np.int64
    )


def _sampling_hash() -> Column:
    return xxhash64(lit(SEED), "doc_id")


def _copy_count(plan: Column) -> Column:
    return (
        floor(plan["rate"]) + when(_sampling_hash() <= plan["cutoff"], 1).otherwise(0)
    ).cast("int")


def _build_sampling_plan(
    keyed_df: DataFrame, weights: SourceWeights, max_copies: int
) -> DataFrame:
    """Build a ``plan`` per ``cell`` with its sampling rate and the hash cutoff for rounding up."""
    cells = materialize(
        keyed_df.groupBy("cell").agg(count("*").alias("n")).select("cell.*", "n")
    )
    totals_df = cells.groupBy("source").agg(F.sum(col("size") * col("n")))
    source_totals = collect_small(totals_df, "sources", MAX_SOURCES)
    source_totals.sort(key=lambda row: (row.source is None, row.source))
    sources = [source for source, _ in source_totals]
    sizes = np.array([size for _, size in source_totals], np.int64)
    if isinstance(weights, Mapping):
        weights = [weights.get(source, 0) for source in sources]
    weights = np.fromiter(itertools.cycle(weights), float, len(sources))
    targets = compute_source_targets(sizes, weights, max_copies)
    tilts = _solve_tilts(cells, sources, sizes, targets, max_copies)

    rate = (
        when(col("target") == 0, 0.0)
        .when(col("target") >= max_copies * col("source_size"), float(max_copies))
        .otherwise(_sampling_rate(max_copies))
    )
    rates_df = _with_source_values(
        cells, sources, source_size=sizes, target=targets, tilt=tilts
    )
    rates_df = rates_df.withColumns({"rate": rate, "rounded_up": lit(0).cast("long")})
    rounded_df = rates_df.groupBy("source").applyInPandas(
        _round_source_rates, rates_df.schema
    )
    rounded_df = materialize(rounded_df.withColumn("cell", struct("source", "size")))

    quotas_df = rounded_df.where(col("rounded_up") > 0).select("cell", "rounded_up")
    ranked_df = with_group_rank(
        skew_aware_join(keyed_df, quotas_df, "cell", "inner"),
        "rank",
        "cell",
        _sampling_hash(),
    )
    cutoffs_df = ranked_df.where(col("rank") + 1 == col("rounded_up"))
    plan_df = rounded_df.join(
        cutoffs_df.select("cell", _sampling_hash().alias("cutoff")), "cell", "left"
    )
    plan = struct("source_size", "target", "rate", "cutoff")
    return materialize(plan_df.select("cell", plan.alias("plan")))


def _sampling_rate(max_copies: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(max_copies)))


def _with_source_values(
    cells: DataFrame, sources: list[str | None], **columns: np.ndarray
) -> DataFrame:
    """Join ``columns``, each holding one value per source, onto ``cells``."""
    schema_fields = (
        f"{name} {'double' if v.dtype == float else 'long'}"
        for name, v in columns.items()
    )
    rows = list(
        zip(sources, *(values.tolist() for values in columns.values()), strict=True)
    )
    lookup_df = create_small_table(
        cells.sparkSession, rows, ", ".join(["name string", *schema_fields])
    )
    return cells.join(broadcast(lookup_df), col("source").eqNullSafe(col("name"))).drop(
        "name"
    )


def _solve_tilts(
    cells: DataFrame,
    sources: list[str | None],
    sizes: np.ndarray,
    targets: np.ndarray,
    max_copies: int,
) -> np.ndarray:
    """Solve for the tilts of all sources at once, with one aggregation per Newton step.

    Each document belongs to one source, so the dual's Hessian is diagonal. The ``max_copies`` cap
    makes the gradient non-smooth, so a step outside the root's bracket falls back to bisection.
    """
    tilts = np.zeros(len(sources))
    is_active = (targets > 0) & (targets < max_copies * sizes)
    # Non-empty documents have at least one word, so these bounds bracket the root.
    target_ratios = np.divide(targets, sizes, out=np.ones_like(tilts), where=is_active)
    low = np.minimum(np.log(target_ratios), 0) - 1
    high = np.full(len(sources), np.log(max_copies))
    expected_words = col("n") * col("size") * _sampling_rate(max_copies)
    curvature_term = when(
        _sampling_rate(max_copies) < max_copies, expected_words * col("size")
    ).otherwise(0)
    for _ in range(MAX_NEWTON_STEPS):
        tilted_df = _with_source_values(
            cells, sources, number=np.arange(len(sources)), tilt=tilts
        )
        sums = (
            tilted_df.groupBy("number")
            .agg(F.sum(expected_words), F.sum(curvature_term))
            .toArrow()
            .sort_by("number")
        )
        gradient = sums[1].to_numpy() - targets
        curvature = sums[2].to_numpy()
        is_active &= np.abs(gradient) > np.maximum(0.5, 1e-6 * targets)
        if not is_active.any():
            return tilts
        low = np.where(gradient < 0, tilts, low)
        high = np.where(gradient > 0, tilts, high)
        with np.errstate(divide="ignore", invalid="ignore"):
            newton_tilts = tilts - gradient / curvature
        in_bracket = (low < newton_tilts) & (newton_tilts < high)
        tilts = np.where(
            is_active, np.where(in_bracket, newton_tilts, (low + high) / 2), tilts
        )
    raise ArithmeticError(f"the tilts did not settle in {MAX_NEWTON_STEPS} steps")


def _round_source_rates(cells: pd.DataFrame) -> pd.DataFrame:
    """Compute how many documents in each of one source's cells have their rate rounded up.

    Cells are processed in descending size order, carrying the rounding error forward. Short
    documents compensate for long ones, so the source ends within a few words of its target.
    """
    cells = cells.sort_values("size", ascending=False)
    residual = (
        cells["target"].iloc[0] - (cells["rate"] * cells["size"] * cells["n"]).sum()
    )
    counts = []
    for size, n_docs, fraction in zip(
        cells["size"], cells["n"], cells["rate"] % 1, strict=True
    ):
        residual += fraction * size * n_docs
        counts.append(min(max(round(residual / size), 0), n_docs) if fraction else 0)
        residual -= counts[-1] * size
    return cells.assign(rounded_up=counts)
