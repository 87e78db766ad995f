"""The boosting loop: margin updates, loss derivatives, dropout and evaluation metrics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, avg, col, explode, get, lit, when

from faultsift.functions import margins as margin_functions
from faultsift.operators import arrays
from faultsift.operators.boosting.classifier import (
    TreeClassifier,
    check_model_size,
    build_tree_table,
)
from faultsift.operators.boosting.forest import Forest
from faultsift.operators.boosting.frontier import TreeSpec
from faultsift.operators.boosting.growth import TreeGrower
from faultsift.operators.boosting.settings import BoostingSettings
from faultsift.operators.boosting.training_set import Cuts, TrainingSet
from faultsift.operators.partitioning import materialize, release_materialized
from faultsift.sources import tables

# Maximum number of margin updates to recompute for a partition after an executor is lost.
_UPDATES_PER_CHECKPOINT = 5

# Approximate number of (row, tree) scores per block when computing the training history.
_SCORES_PER_BLOCK = 1 << 21

# Seed components that keep the dropout, row sampling and feature sampling streams independent.
_HIDDEN_ROUNDS, _ROWS, _FEATURES = 1, 2, 3


class BoostingRound(NamedTuple):
    """One tree per class, and the earlier rounds (1-based) dropped out while they were grown."""

    trees: list[np.ndarray]
    hidden: list[int]


class FitMetrics(NamedTuple):
    """Row count, log loss and error rate of a split. Loss and error are None if it is empty."""

    rows: int = 0
    loss: float | None = None
    error: float | None = None

    @property
    def accuracy(self) -> float:
        """The fraction of rows predicted correctly, or 0 if there are no rows."""
        return round((1 - self.error) * self.rows) / self.rows if self.rows else 0.0


class RoundMetrics(NamedTuple):
    """Metrics on the full training (`fitted`), validation (`watched`) and holdout splits.

    The training split covers every row eligible for training, whether or not it was sampled.
    """

    fitted: FitMetrics
    watched: FitMetrics
    held_out: FitMetrics


@dataclass
class Run:
    """Training state of one model. If `holds_out` is set, holdout rows are not trained on."""

    settings: BoostingSettings
    holds_out: bool = False
    rounds: list[BoostingRound] = field(default_factory=list)
    watched_losses: list[float] = field(default_factory=list)

    @property
    def finished(self) -> bool:
        """Whether the run has completed all rounds or triggered early stopping."""
        patience = self.settings.early_stopping_rounds
        losses = self.watched_losses
        stopped_early = 0 < patience < len(losses) and min(losses[-patience:]) >= min(
            losses[:-patience]
        )
        return stopped_early or len(self.rounds) >= self.settings.rounds

    @property
    def depth(self) -> int:
        """The maximum depth of the trees grown so far."""
        return max(
            int(tree["depth"].max()) for trees, _ in self.rounds for tree in trees
        )

    def next_hidden(self) -> list[int]:
        """Return the rounds (1-based) to drop out during the next round."""
        num_rounds = len(self.rounds)
        rng = np.random.default_rng((self.settings.seed, _HIDDEN_ROUNDS, num_rounds))
        if rng.random() < self.settings.skip_drop:
            return []
        return (
            np.flatnonzero(rng.random(num_rounds) < self.settings.drop_rate) + 1
        ).tolist()

    def shrinkage(self, dropped: Sequence[int]) -> float:
        """Return the DART factor that scales down dropped rounds to offset the new round."""
        return len(dropped) / (len(dropped) + self.settings.learning_rate)

    def weights(self) -> list[float]:
        """Return the current weight of each round."""
        weights: list[float] = []
        for _, dropped in self.rounds:
            for round_no in dropped:
                weights[round_no - 1] *= self.shrinkage(dropped)
            weights.append(
                1 / (len(dropped) + self.settings.learning_rate) if dropped else 1.0
            )
        return weights


def _hash_to_uniform(row_seeds: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Hash each (row seed, salt) pair to a uniform value in [0, 1) with the SplitMix64 mixer."""
    bits = row_seeds.view(np.uint64)[:, None] + salts
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return (bits >> 11) * 2.0**-53


class _ActiveRun(NamedTuple):
    """The state of an unfinished run that tasks need. `place` is its index among all runs."""

    place: int
    settings: BoostingSettings
    holds_out: bool
    rounds_done: int


@dataclass(frozen=True)
class _SoftmaxDerivatives:
    """Computes the log loss gradient g and Hessian h per row and tree, packed as complex g + ih.

    The result is 0 for rows outside a tree's sample.
    """

    classes: int
    runs: Sequence[_ActiveRun]

    def __call__(self, rows: pa.Table) -> np.ndarray:
        margins = arrays.unpack_matrix(rows["margins"]) - arrays.unpack_matrix(
            rows["hidden"]
        )
        margins = margins.reshape(len(rows), -1, self.classes)
        labels = rows["label"].to_numpy()[:, None]
        one_hot = labels == np.arange(self.classes)
        is_validation = rows["watched"].to_numpy()
        is_holdout = rows["held_out"].to_numpy()
        is_replacement = rows["stands_in"].to_numpy()
        derivatives = []
        for run_index, settings, use_holdout, num_rounds in self.runs:
            exp_margins = np.exp(
                margins[:, run_index] - margins[:, run_index].max(axis=1, keepdims=True)
            )
            p = exp_margins / exp_margins.sum(axis=1, keepdims=True)
            seed_sequence = np.random.SeedSequence((settings.seed, _ROWS, num_rounds))
            salts = seed_sequence.generate_state(self.classes, np.uint64)
            sample_mask = (
                _hash_to_uniform(rows["draw"].to_numpy(), salts) < settings.row_share
            )
            sample_mask[
                is_validation | (is_holdout if use_holdout else is_replacement)
            ] = False
            weights = sample_mask * np.where(labels == 1, settings.positive_weight, 1.0)
            derivatives.append((p - one_hot + 2j * p * (1 - p)) * weights)
        return np.hstack(derivatives)


@dataclass
class _WeightedTrees:
    """A list of trees, each with a weight and the index of the margin column it contributes to."""

    trees: list[np.ndarray]
    weights: list[float]
    columns: list[int]

    @cached_property
    def _forest(self) -> Forest:
        return Forest(self.trees, absent=-np.inf)

    def sums(self, cuts: Cuts, binned_rows: pa.Array, num_columns: int) -> np.ndarray:
        """Return the weighted sum of tree scores for each binned row and margin column."""
        if not self.trees:
            return np.zeros((len(binned_rows), num_columns))
        rows = cuts.coded(
            *arrays.unpack_binary_with_offsets(binned_rows, cuts.number_type)
        )
        weights = np.array(self.weights)
        columns = np.array(self.columns)
        return self._forest.sum_by_group(rows, weights, columns, num_columns)


@dataclass(frozen=True)
class _MarginUpdate:
    """Rescales dropped rounds, adds the new trees and computes the next round's dropped margins.

    `trees` broadcasts only two `_WeightedTrees`: the trees to add and the trees to drop next.
    Each tree has at most `max_rows` leaves.
    """

    cuts: Broadcast
    shrinkage: np.ndarray
    trees: Broadcast

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added, next_dropped = self.trees.value
        for batch in batches:
            score_args = self.cuts.value, batch["cuts"], len(self.shrinkage)
            margins = arrays.unpack_matrix(batch["margins"]) + added.sums(*score_args)
            margins -= (1 - self.shrinkage) * arrays.unpack_matrix(batch["hidden"])
            yield (
                batch.drop_columns(["margins", "hidden"])
                .append_column("margins", arrays.pack_matrix(margins))
                .append_column(
                    "hidden", arrays.pack_matrix(next_dropped.sums(*score_args))
                )
            )


class _MarginCache:
    """A cached DataFrame of rows and their margins, checkpointed every few updates.

    `weights` holds each run's round weights as currently applied to the margins.
    """

    def __init__(self, rows: DataFrame, num_runs: int, classes: int):
        zeros = array_repeat(lit(0.0), num_runs * classes)
        self.rows = rows.withColumns({"margins": zeros, "hidden": zeros})
        self.weights: list[list[float]] = [[] for _ in range(num_runs)]
        self._schema = self.rows.schema.toNullable()
        self._cached: list[DataFrame] = []
        # Lineage needed to recompute a lost partition: the last checkpoint and all later updates.
        self._checkpoint: DataFrame | None = None
        self._updates: list[_MarginUpdate] = []

    def apply(self, update: _MarginUpdate, weights: list[list[float]]) -> None:
        """Apply a margin update and record the resulting round weights."""
        self._updates.append(update)
        updated_df = self.rows.mapInArrow(update, self._schema)
        if len(self._updates) == _UPDATES_PER_CHECKPOINT:
            updated_df = materialize(updated_df)
            self.release_lineage()
            self._checkpoint = updated_df
        self.rows, self.weights = updated_df.persist(), weights
        self._cached.append(updated_df)

    def release_old_caches(self) -> None:
        """Unpersist all but the latest DataFrame. Call this after a job has populated its cache."""
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()

    def release_lineage(self) -> None:
        """Release all cached DataFrames, broadcast updates and the checkpoint."""
        while self._cached:
            self._cached.pop().unpersist()
        while self._updates:
            self._updates.pop().trees.destroy()
        if self._checkpoint is not None:
            release_materialized(self._checkpoint)
            self._checkpoint = None


class Booster:
    """Trains one or more runs in lockstep so that they share every pass over the data.

    Each row stores its margins and the contribution of the rounds to be dropped next. These are
    cached, and checkpointed every few rounds. Use the booster as a context manager to release
    those resources. A run that already has rounds resumes from its last round.
    """

    def __init__(self, training_set: TrainingSet, *runs: Run):
        self.runs = runs
        self._training_set = training_set
        self._classes = len(training_set.labels)
        self._spark = training_set.rows.sparkSession
        self._fitted = self._measured = _MarginCache(
            training_set.rows, len(runs), self._classes
        )
        if training_set.all_rows is not None:
            self._measured = _MarginCache(
                training_set.all_rows, len(runs), self._classes
            )

    def __enter__(self) -> Booster:
        return self

    def __exit__(self, *_: object) -> None:
        self._fitted.release_lineage()
        self._measured.release_lineage()

    @property
    def finished(self) -> bool:
        """Whether every run is finished."""
        return all(run.finished for run in self.runs)

    def add_round(self) -> None:
        """Grow one more tree per class for every unfinished run."""
        active_runs = [
            (index, run) for index, run in enumerate(self.runs) if not run.finished
        ]
        derivatives = _SoftmaxDerivatives(
            self._classes,
            [
                _ActiveRun(i, run.settings, run.holds_out, len(run.rounds))
                for i, run in active_runs
            ],
        )
        specs = [
            TreeSpec(
                run.settings,
                (run.settings.seed, _FEATURES, len(run.rounds), class_index),
            )
            for _, run in active_runs
            for class_index in range(self._classes)
        ]
        trees = TreeGrower(
            self._training_set, self._current_rows(), derivatives, specs
        ).run()
        self._fitted.release_old_caches()
        for start, (_, run) in zip(range(0, len(trees), self._classes), active_runs):
            run.rounds.append(
                BoostingRound(trees[start : start + self._classes], run.next_hidden())
            )
            num_nodes = sum(len(tree) for round_ in run.rounds for tree in round_.trees)
            check_model_size(self._spark, num_nodes)

        if any(run.settings.early_stopping_rounds for _, run in active_runs):
            metrics = self.measure()
            for index, run in active_runs:
                if metrics[index].watched.rows:
                    run.watched_losses.append(metrics[index].watched.loss)

    def measure(self) -> list[RoundMetrics]:
        """Compute each run's current loss and error rate per split, over all labelled rows."""
        run_col, label_col = col("run"), col("label")
        use_holdout = get(lit([run.holds_out for run in self.runs]), run_col)
        split_col = (
            when(col("held_out") & use_holdout, "held_out")
            .when(col("watched"), "watched")
            .otherwise("fitted")
        )
        metrics_df = (
            self._measured_rows()
            .withColumn("run", explode(lit(list(range(len(self.runs))))))
            .withColumn(
                "margins",
                F.slice("margins", run_col * self._classes + 1, self._classes),
            )
            .groupBy("run", split_col)
            .agg(
                F.count("*"),
                avg(margin_functions.log_loss(label_col)),
                avg((margin_functions.argmax_class() != label_col).cast("double")),
            )
        )
        metrics = {row[:2]: FitMetrics(*row[2:]) for row in metrics_df.collect()}
        self._measured.release_old_caches()
        return [
            RoundMetrics(
                *(
                    metrics.get((index, split), FitMetrics())
                    for split in RoundMetrics._fields
                )
            )
            for index in range(len(self.runs))
        ]

    def _current_rows(self) -> DataFrame:
        """Return the training rows with margins updated for all completed rounds."""
        weights = [run.weights() for run in self.runs]
        if self._fitted.weights != weights:
            self._fitted.apply(self._margin_update(), weights)
        return self._fitted.rows

    def _measured_rows(self) -> DataFrame:
        """Return all labelled rows with margins updated for all completed rounds."""
        if self._measured is self._fitted:
            return self._current_rows()
        weights = [run.weights() for run in self.runs]
        if self._measured.weights != weights:
            self._measured.apply(self._catch_up(weights), weights)
        return self._measured.rows

    def _catch_up(self, weights: list[list[float]]) -> _MarginUpdate:
        """Build an update that applies each round's weight delta since the last evaluation."""
        added = _WeightedTrees([], [], [])
        dropped = _WeightedTrees([], [], [])
        for index, run in enumerate(self.runs):
            weight_pairs = zip_longest(
                weights[index], self._measured.weights[index], fillvalue=0.0
            )
            for (trees, _), (new_weight, old_weight) in zip(run.rounds, weight_pairs):
                if new_weight != old_weight:
                    added.trees.extend(trees)
                    added.weights.extend([new_weight - old_weight] * self._classes)
                    added.columns.extend(
                        range(index * self._classes, (index + 1) * self._classes)
                    )
        return self._update_of(added, dropped, np.ones((len(self.runs), self._classes)))

    def _margin_update(self) -> _MarginUpdate:
        added = _WeightedTrees([], [], [])
        next_dropped = _WeightedTrees([], [], [])
        shrinkage = np.ones((len(self.runs), self._classes))
        for index, run in enumerate(self.runs):
            new_rounds = range(
                len(self._fitted.weights[index]) + 1, len(run.rounds) + 1
            )
            if new_rounds:
                shrinkage[index] = run.shrinkage(run.rounds[-1].hidden)
            weights = run.weights()
            for target, round_nos in (
                (added, new_rounds),
                (next_dropped, run.next_hidden()),
            ):
                for round_no in round_nos:
                    target.trees.extend(run.rounds[round_no - 1].trees)
                    target.weights.extend([weights[round_no - 1]] * self._classes)
                    target.columns.extend(
                        range(index * self._classes, (index + 1) * self._classes)
                    )
        return self._update_of(added, next_dropped, shrinkage)

    def _update_of(
        self, added: _WeightedTrees, next_dropped: _WeightedTrees, shrinkage: np.ndarray
    ) -> _MarginUpdate:
        check_model_size(self._spark, sum(map(len, added.trees + next_dropped.trees)))
        broadcast_trees = self._spark.sparkContext.broadcast((added, next_dropped))
        return _MarginUpdate(
            self._training_set.cuts, shrinkage.ravel(), broadcast_trees
        )


def build_classifier(training_set: TrainingSet, run: Run) -> TreeClassifier:
    """Build a classifier from a run's completed rounds."""
    labels = training_set.labels
    round_tables = [
        build_tree_table(round_no, labels, weight, trees)
        for round_no, ((trees, _), weight) in enumerate(
            zip(run.rounds, run.weights()), start=1
        )
    ]
    trees_df = training_set.rows.sparkSession.createDataFrame(
        pa.concat_tables(round_tables)
    )
    parameters = {
        **asdict(run.settings),
        "objective": "softmax",
        "classes": len(labels),
    }
    return TreeClassifier(trees_df, parameters)


def fit_classifier(
    training_set: TrainingSet, settings: BoostingSettings
) -> TreeClassifier:
    """Train a classifier on all rows outside the validation split."""
    run = Run(settings)
    with Booster(training_set, run) as booster:
        while not booster.finished:
            booster.add_round()
    return build_classifier(training_set, run)


@dataclass(frozen=True)
class _RoundEvaluator:
    """Aggregates a partition's loss and error count per round, scoring each row once per tree.

    `changes` lists the (0-based round index, weight delta) pairs applied in each round.
    """

    cuts: Broadcast
    trees: Broadcast
    classes: int
    changes: list[list[tuple[int, float]]]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_rounds = len(self.changes)
        totals = np.zeros((2, 3, num_rounds))
        block_size = _SCORES_PER_BLOCK // (num_rounds * self.classes) + 1
        for batch in batches:
            for start in range(0, len(batch), block_size):
                self._add(batch.slice(start, block_size), totals)
        for is_validation, (counts, loss, errors) in zip((False, True), totals):
            keys = {
                "round": np.arange(num_rounds),
                "watched": np.full(num_rounds, is_validation),
            }
            yield pa.record_batch(
                keys | {"rows": counts, "loss": loss, "errors": errors}
            )

    def _add(self, rows: pa.RecordBatch, totals: np.ndarray) -> None:
        labels = rows["label"].to_numpy()
        row_indices = np.arange(len(rows))
        split_ids = rows["watched"].to_numpy(zero_copy_only=False).astype(np.intp)
        num_trees = len(self.changes) * self.classes
        scores = self.trees.value.sums(self.cuts.value, rows["cuts"], num_trees)
        scores = np.ascontiguousarray(scores.T).reshape(-1, self.classes, len(rows))
        margins = np.zeros(scores.shape[1:])
        for round_index, weight_deltas in enumerate(self.changes):
            margins += sum(delta * scores[i] for i, delta in weight_deltas)
            max_margin = margins.max(axis=0)
            loss = (
                np.log(np.exp(margins - max_margin).sum(axis=0))
                + max_margin
                - margins[labels, row_indices]
            )
            for metric_index, values in enumerate(
                (None, loss, margins.argmax(axis=0) != labels)
            ):
                totals[:, metric_index, round_index] += np.bincount(
                    split_ids, values, 2
                )


def _compute_round_metrics(training_set: TrainingSet, run: Run) -> list[RoundMetrics]:
    """Compute per-round metrics in a single pass over all rows, for a run with no holdout split."""
    df = training_set.rows if training_set.all_rows is None else training_set.all_rows
    round_indices = range(len(run.rounds))
    weights = [
        replace(run, rounds=run.rounds[: index + 1]).weights()
        for index in round_indices
    ]
    weight_deltas = [
        [
            (index, new - old)
            for index, (old, new) in enumerate(zip([*previous, 0.0], current))
            if new != old
        ]
        for previous, current in zip([[], *weights], weights)
    ]
    trees = [tree for round_ in run.rounds for tree in round_.trees]
    broadcast_trees = df.sparkSession.sparkContext.broadcast(
        _WeightedTrees(trees, [1.0] * len(trees), list(range(len(trees))))
    )
    evaluator = _RoundEvaluator(
        training_set.cuts, broadcast_trees, len(training_set.labels), weight_deltas
    )
    # Materialize first: a task that both bins and evaluates rows would need two Python workers.
    materialized_df = materialize(df.select("label", "watched", "cuts"))
    schema = "round bigint, watched boolean, rows double, loss double, errors double"
    grouped = materialized_df.mapInArrow(evaluator, schema).groupBy("round", "watched")
    metrics = {
        (index, is_validation): (
            FitMetrics(int(count), loss / count, errors / count)
            if count
            else FitMetrics()
        )
        for index, is_validation, count, loss, errors in grouped.sum(
            "rows", "loss", "errors"
        ).collect()
    }
    release_materialized(materialized_df)
    broadcast_trees.destroy()
    return [
        RoundMetrics(metrics[index, False], metrics[index, True], FitMetrics())
        for index in round_indices
    ]


def boosting_history(
    training_set: TrainingSet, settings: BoostingSettings
) -> DataFrame:
    """Train a model and return each round's dropped rounds, final weight and metrics.

    Metrics are computed during training only if early stopping needs them. Otherwise all rounds
    are evaluated at the end.
    """
    run, metrics = Run(settings), []
    with Booster(training_set, run) as booster:
        while not booster.finished:
            booster.add_round()
            if settings.early_stopping_rounds:
                metrics += booster.measure()
    metrics = metrics or _compute_round_metrics(training_set, run)
    history = [
        (
            round_no,
            dropped,
            weight,
            train.rows + validation.rows,
            *validation,
            *train[1:],
        )
        for round_no, ((_, dropped), weight, (train, validation, _)) in enumerate(
            zip(run.rounds, run.weights(), metrics), start=1
        )
    ]
    return tables.from_rows(
        training_set.rows.sparkSession,
        history,
        """round_no int, hidden_rounds array<int>, final_weight double, n_rows bigint,
        n_watched bigint, watch_loss double, watch_error double, fit_loss double,
        fit_error double""",
    )
