"""Mix sources according to target weights that change during training.

A schedule gives each source's weight at evenly spaced knots, with linear interpolation between
them. The total area under this curve determines the source's share of the words, and the area up to
a given time is its cumulative demand. Each source's documents are shuffled deterministically per
epoch, and a document is scheduled at the time the demand reaches its middle word. Sorting all
documents by that time gives the training order.

Everything is a column expression. Planning uses only ids and sizes; text is shuffled only at the
end.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode_outer,
    floor,
    forall,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from faultsift.functions.draws import DEFAULT_SEED, uniform
from faultsift.llm.frames import join_lookup, look_up, with_struct_fields
from faultsift.llm.words import words
from faultsift.operators.partitioning import materialize, unique_column_name


@dataclass(frozen=True)
class _CumulativeDemand:
    """The integral of a piecewise linear rate. Time is measured in knot intervals."""

    rates: Column
    knots: int

    @property
    def at_knots(self) -> list[Column]:
        areas = ((self.rates[i] + self.rates[i + 1]) / 2 for i in range(self.knots - 1))
        return list(accumulate(areas, initial=lit(0.0)))

    def _phase(self, phase_index: Column) -> tuple[Column, Column, Column]:
        """Return the cumulative demand and rate at the start of a phase, and the rate's slope."""
        rate = self.rates[phase_index]
        return (
            array(*self.at_knots)[phase_index],
            rate,
            self.rates[phase_index + 1] - rate,
        )

    def until(self, time: Column) -> Column:
        phase_index = least(floor(time), lit(self.knots - 2))
        start_demand, rate, slope = self._phase(phase_index)
        return start_demand + (rate + slope * (time - phase_index) / 2) * (
            time - phase_index
        )

    def time_of(self, demand: Column) -> Column:
        """Invert `until`, using a form of the quadratic formula that also holds for zero slope."""
        phase_index = sum(
            ((knot_demand < demand).cast("int") for knot_demand in self.at_knots[1:-1]),
            lit(0),
        )
        start_demand, rate, slope = self._phase(phase_index)
        remaining_demand = demand - start_demand
        sqrt_discriminant = sqrt(
            greatest(rate * rate + 2 * slope * remaining_demand, lit(0.0))
        )
        return phase_index + least(
            try_divide(2 * remaining_demand, rate + sqrt_discriminant), lit(1.0)
        )


def _key(id_column: str, source_column: str) -> Column:
    return struct(col(source_column).alias("source"), col(id_column).alias("id"))


def _count_knots(schedule: DataFrame) -> int:
    """Validate the schedule and return the number of weights per source."""
    has_valid_weights = forall(
        "weights", lambda w: w.isNotNull() & (w >= 0) & (w < float("inf"))
    )
    n_duplicates, min_knots, max_knots, all_valid = schedule.agg(
        count("*") - count_distinct(struct("source")),
        F.min(size("weights")),
        F.max(size("weights")),
        bool_and(coalesce(has_valid_weights, lit(False))),
    ).first()
    if all_valid is None:
        return 2
    if n_duplicates or not all_valid or min_knots != max_knots or max_knots < 2:
        raise ValueError(
            "A schedule needs one row per source, each with the same number (two or more) of "
            "finite weights that are not negative"
        )
    return max_knots


def _with_target_words(
    sources_df: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by `weight`, redistributing what exceeds a source's capacity.

    Uses water-filling: each pass over the materialized sources raises the words per unit weight to
    use up the budget left by saturated sources, until no more saturate. This is Newton's method, so
    it converges in a few passes.
    """
    weight = col("weight")
    capacity = when(weight > 0, col("source_size") * max_epochs).otherwise(0)
    # Scale weights by a power of two and sum them as decimals, so the sum is order-independent.
    weight_scale = 2.0 ** math.frexp(sources_df.agg(F.max(weight)).first()[0] or 0.0)[1]
    scaled_weight = (weight / weight_scale).cast("decimal(38, 26)")
    words_per_weight = 0.0
    while True:
        is_saturated = capacity <= weight * words_per_weight
        remaining_words = F.sum("source_size") * share - F.sum(
            when(is_saturated, capacity).otherwise(0)
        )
        remaining_weight = (
            F.sum(when(~is_saturated, scaled_weight)).cast("double") * weight_scale
        )
        next_words_per_weight = sources_df.agg(
            try_divide(remaining_words, remaining_weight)
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", least(capacity.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _with_word_offsets(copies_df: DataFrame, seed: int) -> DataFrame:
    """Randomly order each epoch of each source and add `words_before`, the row's offset in it.

    A source of n documents is split into about √n contiguous buckets, so neither the running sum
    within a bucket nor the one across buckets puts a large source into a single task.
    """
    sort_key = uniform(struct("key", "epoch"), "curriculum", seed)
    bucket_id = floor(sort_key * ceil(sqrt("documents"))).alias("number")
    copies_df = copies_df.select(
        "key",
        "size",
        "origin",
        "epoch",
        struct("origin", "epoch", bucket_id).alias("stretch"),
    )
    epoch_window = Window.partitionBy("stretch.origin", "stretch.epoch").orderBy(
        "stretch.number"
    )
    bucket_offsets_df = (
        copies_df.groupBy("stretch")
        .agg(F.sum("size").alias("size"))
        .select(
            "stretch", (F.sum("size").over(epoch_window) - col("size")).alias("start")
        )
    )
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy("stretch").orderBy(sort_key, "key")
    ) - col("size")
    return copies_df.join(bucket_offsets_df, "stretch").withColumn(
        "words_before", col("start") + offset_in_bucket
    )


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources. Each `key` is a struct of a document's source and id.

    Attributes:
        sizes: `key` and `size` in words, for every input row.
        sources: `source`, with its `source_size` and `target` in words.
        order: One row per sampled copy, range-partitioned and sorted by position: `key`, `size`,
            zero-based `epoch`, `progress` through the schedule from 0 to 1, and `position`, the
            cumulative word demand across all sources at that point.
    """

    sizes: DataFrame
    sources: DataFrame
    order: DataFrame
    id_column: str
    source_column: str

    def arrange(self, documents: DataFrame) -> DataFrame:
        """Return sampled documents in training order, with `epoch`, `progress` and `position`."""
        key = _key(self.id_column, self.source_column)
        slot_column = unique_column_name(documents, "slot")
        slots_df = self.order.select(
            "key", struct("epoch", "progress", "position").alias(slot_column)
        )
        scheduled_df = with_struct_fields(
            join_lookup(documents, key, slots_df, "inner"), col(slot_column)
        ).drop(slot_column)
        return scheduled_df.orderBy("position", key, "epoch")

    def usage(self) -> DataFrame:
        """Return, for every input row, `id`, `source`, `size`, `source_size`, `target`, `taken`
        (words sampled across all copies) and the `positions` of its copies."""
        positions_df = self.order.groupBy("key").agg(
            sort_array(collect_list("position")).alias("positions")
        )
        usage_df = join_lookup(
            self.sizes, col("key"), positions_df, "left", 2 * self.order.count()
        )
        sources_df = self.sources.select(
            struct("source").alias("key"), "source_size", "target"
        )
        usage_df = join_lookup(usage_df, struct("key.source"), sources_df, "inner")
        usage_df = usage_df.withColumn("positions", coalesce("positions", array()))
        sampled_words = (col("size") * size("positions")).alias("taken")
        return usage_df.select(
            "key.*", "size", "source_size", "target", sampled_words, "positions"
        )


def plan_mix(
    documents: DataFrame,
    schedule: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = DEFAULT_SEED,
) -> MixPlan:
    """Plan how many times each document is sampled and where it appears in the training order.

    Documents are never split, so a source misses its target by at most half of one document.
    Null is treated as a regular source. Sources missing from the schedule and documents without
    words are excluded. Rows with the same source and id, including nulls, are all counted and are
    sampled together. Ties in position are broken by source, id and epoch.

    Args:
        schedule: `source` and `weights`, an array of the source's weights from the start of
            training to the end. If a source's capacity caps its target, its whole curve is scaled
            down proportionally.
        share: The size of the mix, as a multiple of the word count of `documents`.
        max_epochs: The maximum number of times a document is sampled.
    """
    if share <= 0 or max_epochs < 1:
        raise ValueError("share must be positive and max_epochs at least 1")
    n_knots = _count_knots(schedule)
    word_count = size(words(text_column)).cast("long").alias("size")
    sizes_df = materialize(
        documents.select(_key(id_column, source_column).alias("key"), word_count)
    )

    source_key = struct("key.source").alias("origin")
    weights_df = schedule.select(
        struct("source").alias("origin"), col("weights").cast("array<double>")
    )
    weighted_sources_df = materialize(
        sizes_df.groupBy(source_key)
        .agg(F.sum("size").alias("source_size"), count("*").alias("documents"))
        .join(weights_df, "origin", "left")
        .withColumn(
            "weight",
            coalesce(_CumulativeDemand(col("weights"), n_knots).at_knots[-1], lit(0.0)),
        )
    )
    scale = try_divide("target", "weight")
    sources_df = materialize(
        _with_target_words(weighted_sources_df, share, max_epochs).withColumn(
            "rates", transform("weights", lambda weight: weight * scale)
        )
    )
    n_sources, *total_rates = sources_df.agg(
        count("*"), *(F.sum(col("rates")[knot]) for knot in range(n_knots))
    ).first()
    total_demand = _CumulativeDemand(
        array(*(lit(rate or 0.0) for rate in total_rates)), n_knots
    )

    def join_active_sources(df: DataFrame) -> DataFrame:
        active_sources_df = sources_df.where(col("target") > 0)
        return look_up(
            df, active_sources_df, "origin", spread_by="key", size=n_sources * n_knots
        )

    non_empty_df = (
        sizes_df.where(col("size") > 0).groupBy("key").agg(F.sum("size").alias("size"))
    )
    last_epoch = ceil(col("target") / col("source_size")).cast("int") - 1
    copies_df = join_active_sources(non_empty_df.select("*", source_key)).withColumn(
        "epoch", explode_outer(sequence(lit(0), last_epoch))
    )
    midpoint = col("epoch") * col("source_size") + col("words_before") + col("size") / 2
    order_df = (
        join_active_sources(_with_word_offsets(copies_df, seed))
        .withColumn("middle", midpoint)
        .where(col("middle") < col("target"))
        .withColumn(
            "time", _CumulativeDemand(col("rates"), n_knots).time_of(col("middle"))
        )
        .select(
            "key",
            "size",
            "epoch",
            (col("time") / (n_knots - 1)).alias("progress"),
            floor(total_demand.until(col("time"))).alias("position"),
        )
        .orderBy("position", "key", "epoch")
    )
    targets_df = sources_df.select("origin.source", "source_size", "target")
    return MixPlan(
        sizes_df, targets_df, materialize(order_df), id_column, source_column
    )
