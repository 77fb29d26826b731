"""Weighted source mixing, implemented with DataFrame functions only.

Each source's documents are ordered by hash and a cumulative size is computed in that order. The
source is repeated for as many full epochs as its budget allows, and the last epoch is truncated
at the exact word. The hashes are uniform, so equal-width hash ranges partition any source evenly
without sampling: each range is summed in its own task, offset by the total of preceding ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeferry.llm.frames import (
    pack_rows,
    get_shuffle_partitions,
    unpack_rows,
    with_new_text,
)
from storeferry.llm.words import SPACED_WORD
from storeferry.operators.ranking import with_row_numbers, with_running_totals
from storeferry.sources.files import Snapshot

Weights = Sequence[float] | Mapping[str | None, float]

_RANGES_PER_PARTITION = 2
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def word_count(text: Column | str) -> Column:
    return F.zeroifnull(F.regexp_count(text, F.lit(SPACED_WORD))).cast("long")


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    volume: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Compute how much of each document to include in the mix.

    A budget of ``volume`` times the total ``size`` is split across sources by weight. ``weights``
    is either a mapping from source to weight (unlisted sources get zero) or a sequence assigned
    round-robin to the sources in code point order. Each target is capped at ``max_epochs`` times
    its source's size, and the excess is redistributed to the other sources. Adds or replaces the
    columns ``size``, ``source_size``, ``target`` and ``taken``. Within each source, ``taken``
    sums to the rounded target.

    Null is treated as a separate source and sorts last. A null size counts as zero and gets no
    allocation. Each input row yields one output row, including duplicates and rows with a null
    id; rows with the same id and size are interchangeable. The result does not depend on how the
    input is partitioned.
    """
    return _allocate_budget(
        _assign_ranges(docs, size, weights, volume, max_epochs, seed),
        _cumulative_size_before(),
    )


def mix_sources(
    docs: DataFrame, weights: Weights, volume: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Return the mixed corpus, with one row per document per epoch and sizes measured in words.

    Adds the ``plan_mix`` columns and a 1-based ``epoch``. ``taken`` is the word count of each
    copy; the one copy per source that exhausts the budget has its ``text`` truncated to that many
    words. Documents with no allocation, such as those without words, are dropped.

    Order only matters in the hash range where the budget runs out, so only the texts of one range
    per source are sorted.
    """
    size = F.col("size")
    taken = F.col("taken")
    text = F.col("text")
    ranged_df = _assign_ranges(
        docs, word_count("text"), weights, volume, max_epochs, seed
    )
    non_boundary_df = _allocate_budget(ranged_df.where("NOT is_cut"), F.lit(0))
    plan_df = non_boundary_df.union(
        _allocate_budget(ranged_df.where("is_cut"), _cumulative_size_before())
    ).where(taken > 0)
    copies_df = plan_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.ceil(taken / size)))
    )
    copies_df = copies_df.withColumn(
        "taken", F.least(size, taken - (F.col("epoch") - 1) * size)
    )

    suffix = F.element_at(F.split(text, F.lit(_WORD_END), (taken + 1).cast("int")), -1)
    truncated = F.left(text, F.length(text) - F.length(suffix))
    return unpack_rows(
        with_new_text(
            pack_rows(copies_df, size, taken, text), F.when(taken < size, truncated)
        )
    )


def _assign_ranges(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    volume: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Pack rows and add their hash ``range``, full ``epochs`` and remaining budget (``left``)."""
    bits = (
        _RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    size = F.zeroifnull(size).cast("long")
    sort_key = F.xxhash64(F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), size))
    df = pack_rows(docs, "doc_id", "source", size.alias("size"), sort_key.alias("key"))
    df = df.withColumn(
        "range", F.struct("source", F.shiftright("key", 64 - bits).alias("no"))
    )

    range_sizes = Snapshot(
        df.groupBy("range").agg(F.sum("size").alias("words")), "range-sizes"
    )
    sources_df = range_sizes.rows.groupBy("range.source").agg(
        F.sum("words").alias("source_size")
    )
    targets_df = _compute_target_sizes(
        _with_weights(sources_df, weights), volume, max_epochs
    )

    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    with range_sizes:
        ranges_df = range_sizes.rows.join(
            targets_df, F.col("range.source").eqNullSafe(F.col("source"))
        )
        ranges_df = (
            ranges_df.withColumn("epochs", F.call_function("div", budget, epoch_size))
            .withColumn(
                "left", budget % epoch_size - _sum_before("words", "source", "range.no")
            )
            .withColumn("is_cut", F.col("left").between(1, F.col("words") - 1))
        )
        range_budgets = Snapshot(ranges_df.drop("source", "words"), "range-budgets")
    return df.join(range_budgets.lookup(), "range")


def _allocate_budget(df: DataFrame, preceding_size: Column) -> DataFrame:
    last_epoch_size = F.least(
        "size", F.greatest(F.col("left") - preceding_size, F.lit(0))
    )
    df = df.withColumn("taken", F.col("epochs") * F.col("size") + last_epoch_size)
    return unpack_rows(df, "size", "source_size", "target", "taken")


def _cumulative_size_before() -> Column:
    return _sum_before("size", "range", "key", "doc_id", "size")


def _sum_before(value_col: str, partition_col: str, *order_cols: str) -> Column:
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    weight_array = F.array(*(F.lit(float(value)) for value in values))
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), weight_array[i])
            for i, name in enumerate(weights)
        )
        return sources_df.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    numbered_df = with_row_numbers(
        sources_df, "place", [F.asc_nulls_last("source")], after=-1
    )
    return numbered_df.withColumn(
        "weight", weight_array[F.col("place") % len(values)]
    ).drop("place")


def _compute_target_sizes(
    sources_df: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Compute targets by water-filling: each source gets ``min(level * weight, cap)``.

    Sources reach their caps in order of size-to-weight ratio. Assuming that exactly the sources
    before a given one are capped never overestimates the shared level, so the true level is the
    maximum of these estimates.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    order_cols = [F.try_divide(size, weight).asc_nulls_last(), F.col("source")]
    totals_df = with_running_totals(sources_df, order_cols, sizes=size, weights=weight)
    remaining = volume * F.col("final_sizes").cast("double") - max_epochs * (
        F.col("sizes") - size
    )
    estimate = F.try_divide(
        remaining, F.col("final_weights") - F.col("weights") + weight
    )
    level = totals_df.agg(F.max(F.when(weight > 0, estimate))).first()[0] or 0.0
    target = F.least(size * float(max_epochs), weight * level)
    return totals_df.select("source", "source_size", target.alias("target"))
