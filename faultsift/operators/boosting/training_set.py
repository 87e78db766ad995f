"""Labelled feature vectors, binned once and reused across training runs."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    lit,
    log2,
    percentile_approx,
    sequence,
    unwrap_udt,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from faultsift.functions import draws
from faultsift.operators import arrays
from faultsift.operators.arrays import DictionaryEncodedRows, SparseRows
from faultsift.operators.boosting.settings import BoostingSettings
from faultsift.operators.labels import LabelIndex
from faultsift.operators.lookup import collect_if_small
from faultsift.operators.partitioning import (
    materialize,
    add_row_number_and_lag,
    get_parallelism,
    release_materialized,
)
from faultsift.session import ship_package

TASK_VALUES_SETTING = "spark.faultsift.boosting.valuesPerTask"
_DEFAULT_TASK_VALUES = 8_000_000

# Below this partition size, task startup overhead outweighs the work.
_MIN_PARTITION_VALUES = 160_000

# All cuts are broadcast, at 24 bytes each.
_MAX_CUTS = 8_000_000

# Thresholds keep this many mantissa bits after the leading one, which bounds the number of
# distinct values counted per feature.
_THRESHOLD_DIGITS = 7

_QUANTILE_ACCURACY = 10_000


def get_max_task_values(spark: SparkSession) -> int:
    """Return the maximum number of stored feature values per boosting task."""
    return int(spark.conf.get(TASK_VALUES_SETTING, str(_DEFAULT_TASK_VALUES)))


@dataclass(frozen=True)
class Cuts:
    """Candidate split points, sorted by feature and threshold.

    For each feature, a binned row stores the highest cut at or below its value, if any. The row is
    therefore above cut `c` if it contains a cut in `range(c, stops[c])`.
    """

    features: np.ndarray
    thresholds: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray, thresholds: np.ndarray) -> Cuts:
        """Build from (feature, threshold) pairs that are already sorted."""
        return cls(
            features, thresholds, np.searchsorted(features, features, side="right")
        )

    def __len__(self) -> int:
        return len(self.features)

    @property
    def number_type(self) -> np.dtype:
        """The smallest dtype that can hold a cut ID."""
        return np.min_scalar_type(len(self))

    def subset(self, indices: np.ndarray) -> Cuts:
        """Return the cuts at `indices`, which must be in ascending order."""
        return Cuts.of(self.features[indices], self.thresholds[indices])

    def bin(self, rows: SparseRows) -> pa.Array:
        """Convert rows of feature values to lists of cut IDs."""
        row_ids = arrays.owners(rows.offsets)
        columns = rows.columns
        values = rows.values
        # Densify features with a threshold <= 0, because their implicit zeros also fall into a bin.
        dense_features = np.unique(self.features[self.thresholds <= 0])
        is_sparse = ~np.isin(columns, dense_features)
        row_ids = np.concatenate(
            [row_ids[is_sparse], np.arange(rows.height).repeat(len(dense_features))]
        )
        columns = np.concatenate(
            [columns[is_sparse], np.tile(dense_features, rows.height)]
        )
        values = np.concatenate([values[is_sparse], rows.dense(dense_features).ravel()])

        # Complex numbers sort by their real part, then by their imaginary part.
        positions = np.searchsorted(
            self.features + 1j * self.thresholds, columns + 1j * values, "right"
        )
        has_cut = np.append(-1, self.features)[positions] == columns
        row_cut_pairs = np.sort(row_ids[has_cut] << 32 | (positions[has_cut] - 1))
        offsets = np.searchsorted(row_cut_pairs >> 32, np.arange(rows.height + 1))
        return arrays.pack_lists(offsets, row_cut_pairs.astype(np.int32))

    def bin_packed(self, rows: SparseRows) -> pa.Array:
        """Bin the rows and pack each row's cut IDs into one binary value."""
        offsets, cut_ids = arrays.unpack_lists(self.bin(rows))
        return arrays.pack_binary(offsets, cut_ids.to_numpy().astype(self.number_type))

    def coded(self, offsets: np.ndarray, listed: np.ndarray) -> DictionaryEncodedRows:
        """Wrap binned rows for forest traversal. Missing values must be treated as -inf."""
        return DictionaryEncodedRows(offsets, listed, self.features, self.thresholds)

    def unbin(
        self, offsets: np.ndarray, listed: np.ndarray, features: np.ndarray
    ) -> SparseRows:
        """Decode `features` to values in the same bins. Missing values must be treated as -inf."""
        positions = np.flatnonzero(np.isin(self.features, features)[listed])
        listed = listed[positions]
        return SparseRows(
            positions.searchsorted(offsets),
            self.features[listed],
            self.thresholds[listed],
        )


def _count_values(vectors: DataFrame) -> DataFrame:
    """Count each feature's non-zero values, rounded down to `_THRESHOLD_DIGITS` mantissa bits."""
    vector = unwrap_udt("features")
    indices = coalesce(
        vector["indices"], sequence(lit(0), F.size(vector["values"]) - 1)
    )
    value = col("value")
    step = F.pow(2.0, floor(log2(F.abs(value))) - _THRESHOLD_DIGITS)
    return (
        vectors.select(
            inline(arrays_zip(indices, vector["values"])).alias("feature", "value")
        )
        .where(value != 0)
        .groupBy("feature", (floor(value / step) * step).alias("threshold"))
        .agg(F.count("*").alias("rows"))
    )


def _compute_quantile_cuts(counts: DataFrame, max_bins: int) -> DataFrame:
    """Compute up to `max_bins` quantile thresholds per feature, plus one on either side of zero.

    Each is the midpoint of two observed values, which leaves a margin for unseen values on both sides.
    """
    feature_window = Window.partitionBy("feature")
    ordered_window = feature_window.orderBy("threshold")
    threshold = col("threshold")
    rows = col("rows")
    quantile = floor(
        (F.sum(rows).over(ordered_window) - rows)
        * max_bins
        / F.sum(rows).over(feature_window)
    )
    binned_df = counts.withColumn(
        "bin",
        when(F.count("*").over(feature_window) <= max_bins, threshold).otherwise(
            quantile
        ),
    )
    prev_value = lag(threshold, default=-math.inf).over(ordered_window)
    next_value = lead(threshold, default=math.inf).over(ordered_window)
    is_bin_start = col("bin") != lag("bin").over(ordered_window)
    lower_bound = when(threshold > 0, greatest(prev_value, lit(0.0))).otherwise(
        prev_value
    )
    midpoints = array(
        when(
            is_bin_start | ((prev_value < 0) & (threshold > 0)),
            (lower_bound + threshold) / 2,
        ),
        when((threshold < 0) & (next_value > 0), threshold / 2),
    )
    return (
        binned_df.select("feature", midpoints.alias("chosen"))
        .select("feature", explode("chosen").alias("threshold"))
        .dropna()
    )


def find_cuts(vectors: DataFrame, max_bins: int) -> Cuts:
    """Compute split thresholds for the `features` column. The result is independent of partitioning."""
    table = collect_if_small(
        _compute_quantile_cuts(_count_values(vectors), max_bins), _MAX_CUTS
    )
    if table is None:
        raise ValueError(
            f"With max_bins = {max_bins}, the features have over {_MAX_CUTS} thresholds; "
            "lower max_bins or select fewer terms"
        )
    table = table.sort_by([("feature", "ascending"), ("threshold", "ascending")])
    return Cuts.of(
        table["feature"].to_numpy().astype(np.int64), table["threshold"].to_numpy()
    )


def _find_sampling_threshold(
    examples_df: DataFrame, count: int, max_rows: int
) -> float:
    """Return an upper bound on `draw` that keeps `max_rows` of the `count` rows, or slightly more."""
    if count <= max_rows:
        return math.inf
    fraction = min(1.0, max_rows / count + 2 / _QUANTILE_ACCURACY)
    return float(
        examples_df.agg(
            percentile_approx("draw", fraction, _QUANTILE_ACCURACY)
        ).first()[0]
    )


def _prefilter_training_rows(
    examples_df: DataFrame, count: int, held_out: int, max_rows: int
) -> DataFrame:
    """Return a slightly larger superset of the rows that `_sample_training_rows` selects.

    `count` is the number of eligible rows and `held_out` is how many of them are held out. The
    filter uses the sample key (`draw`), so features are never computed for the discarded rows.
    """
    eligible_df = examples_df.where("NOT watched")
    sample_key = col("draw").cast("double")
    is_candidate = sample_key <= _find_sampling_threshold(eligible_df, count, max_rows)
    if held_out:
        threshold = _find_sampling_threshold(
            eligible_df.where("NOT held_out"), count - held_out, max_rows
        )
        is_candidate |= ~col("held_out") & (sample_key <= threshold)
    return eligible_df.where(is_candidate)


def _limit_by_sample_key(examples_df: DataFrame, max_rows: int) -> DataFrame:
    """Return the `max_rows` rows with the lowest `draw`, with their row number in `place`."""
    numbered_df = add_row_number_and_lag(examples_df, [], ["draw", "label"])
    return numbered_df.where(col("place") <= max_rows).drop("previous")


def _sample_training_rows(
    examples_df: DataFrame, max_rows: int, holds_out: bool
) -> DataFrame:
    """Sample `max_rows` rows outside the watch set, plus a replacement for each held-out row sampled."""
    eligible_df = examples_df.where("NOT watched")
    sample_df = _limit_by_sample_key(eligible_df, max_rows)
    if holds_out and (held_out_count := sample_df.where("held_out").count()):
        train_df = _limit_by_sample_key(eligible_df.where("NOT held_out"), max_rows)
        replacements_df = train_df.where(col("place") > max_rows - held_out_count)
        sample_df = sample_df.unionByName(
            replacements_df.withColumn("stands_in", lit(True))
        )
    return sample_df.drop("place")


@dataclass(frozen=True)
class TrainingSet:
    """Binned rows in balanced partitions, each small enough for one task.

    Attributes:
        rows: (label, draw, watched, held_out, stands_in, cuts); `draw` seeds the row's per-tree
            sampling. Replacement rows (`stands_in`) are used only by runs that exclude held-out rows.
        cuts: The broadcast `Cuts`.
        labels: The class labels.
        size: The number of stored feature values plus the number of rows.
        all_rows: All labelled rows, used to measure progress. Set only if `rows` is a sample.
    """

    rows: DataFrame
    cuts: Broadcast
    labels: LabelIndex
    size: int
    partitions: int
    all_rows: DataFrame | None = None

    @classmethod
    def build(
        cls,
        examples_df: DataFrame,
        key: Column,
        labels: LabelIndex,
        settings: BoostingSettings,
        label: str = "label",
        held_out: Column | None = None,
    ) -> TrainingSet:
        """Bin the `features` column, using thresholds computed without watched and held-out rows.

        Args:
            examples_df: Rows with `features` and a label. Rows with a null or unknown label are dropped.
                Labels and keys are read more than once, so materialize a random sample first.
            key: The row key used for deterministic sampling.
            labels: The class labels.
            settings: Provides `seed`, `watch_share`, `max_bins` and `max_rows`.
            label: The name of the label column.
            held_out: Marks the rows that tuning runs use for validation instead of training.
        """
        spark = examples_df.sparkSession
        ship_package(spark)
        class_index = labels.encode(col(label))
        is_watched = draws.uniform(key, "watch", settings.seed) < settings.watch_share
        labelled_df = examples_df.where(class_index.isNotNull()).select(
            class_index.alias("label"),
            xxhash64(lit(f"{settings.seed}:sample"), key).alias("draw"),
            is_watched.alias("watched"),
            (lit(False) if held_out is None else held_out).alias("held_out"),
            lit(False).alias("stands_in"),
            "features",
        )
        counts = (
            labelled_df.where("NOT watched")
            .agg(F.count("*"), count_if("held_out"))
            .first()
        )
        if is_sampled := counts[0] > settings.max_rows:
            candidates_df = materialize(
                _prefilter_training_rows(labelled_df, *counts, settings.max_rows)
            )
            examples_df = materialize(
                _sample_training_rows(candidates_df, settings.max_rows, counts[1] > 0)
            )
            release_materialized(candidates_df)
        else:
            examples_df = materialize(labelled_df)
        total_size = F.sum(F.size(unwrap_udt("features")["values"]) + 1)
        row_count, size = examples_df.agg(F.count("*"), total_size).first()
        if row_count == 0:
            raise ValueError("There is no labelled row to train on")
        cuts = spark.sparkContext.broadcast(
            find_cuts(
                examples_df.where("NOT watched AND NOT held_out"), settings.max_bins
            )
        )

        @arrow_udf(BinaryType())
        def bin_features(vectors: pa.Array) -> pa.Array:
            return arrays.map_slices(
                lambda chunk: cuts.value.bin_packed(arrays.unpack_vectors(chunk)),
                vectors,
            )

        num_partitions = max(
            min(math.ceil(size / _MIN_PARTITION_VALUES) + 1, get_parallelism(spark)),
            math.ceil(
                (size + 4 * len(labels) * row_count)
                / max(get_max_task_values(spark), 1 << 20)
            ),
        )
        binned_df = examples_df.withColumn("cuts", bin_features("features")).drop(
            "features"
        )
        binned_df = materialize(binned_df.repartition(num_partitions))
        release_materialized(examples_df)
        if not is_sampled:
            return cls(binned_df, cuts, labels, size, num_partitions)
        all_binned_df = labelled_df.withColumn("cuts", bin_features("features")).drop(
            "features"
        )
        return cls(binned_df, cuts, labels, size, num_partitions, all_binned_df)
