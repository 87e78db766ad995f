"""Executor-side logic for the map and reduce stages of a tree-growing job."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext

from faultsift.operators import arrays
from faultsift.operators.boosting.forest import Forest
from faultsift.operators.boosting.node_rows import NodeRows
from faultsift.operators.boosting.settings import BoostingSettings
from faultsift.operators.boosting.splits import (
    SplitRule,
    grow_chain,
    grow_subtree,
    select_candidate_cuts,
    sum_derivatives_above,
)
from faultsift.operators.boosting.training_set import Cuts

# `slot` is a node's index in the frontier. Binary columns hold serialized numpy arrays.
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_BINARY = pa.binary()
HISTOGRAMS_SCHEMA = pa.schema(
    dict(
        slot=_INT,
        g=_DOUBLE,
        h=_DOUBLE,
        size=_LONG,
        part=_INT,
        listed=_BINARY,
        sums=_BINARY,
    )
)
ROWS_SCHEMA = pa.schema(
    dict(slot=_INT, derivatives=_BINARY, lengths=_BINARY, listed=_BINARY)
)
SUBTREES_SCHEMA = pa.schema(dict(slot=_INT, nodes=_BINARY))
SPLITS_SCHEMA = pa.unify_schemas(
    [
        HISTOGRAMS_SCHEMA,
        SUBTREES_SCHEMA,
        pa.schema(dict(open=pa.bool_(), leads=_BINARY)),
    ]
)
CANDIDATE_ROWS_SCHEMA = ROWS_SCHEMA.append(pa.field("reach", _INT))

# The rows above a single candidate cut should use at most this fraction of a task's capacity.
_TASK_FRACTION_PER_CANDIDATE = 1 / 4

DerivativesFn = Callable[[pa.Table], np.ndarray]


class TreeSpec(NamedTuple):
    """The settings and feature sampling seed for one tree."""

    settings: BoostingSettings
    seed: tuple[int, ...]

    def usable_cuts(self, cuts: Cuts) -> np.ndarray:
        """Return a boolean mask of the cuts that belong to this tree's sampled features."""
        is_feature_start = np.diff(cuts.features, prepend=-1) > 0
        num_features = int(is_feature_start.sum())
        sample_size = math.ceil(self.settings.feature_share * num_features)
        is_sampled = (
            np.random.default_rng(self.seed).permutation(num_features) < sample_size
        )
        return is_sampled[is_feature_start.cumsum() - 1]


class OpenNode(NamedTuple):
    """A leaf that may still be split."""

    tree: int
    node: int


def _sum_by_key(
    keys: np.ndarray, values: np.ndarray, key_count: int
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys and the sum of values for each, omitting zero sums."""
    distinct_keys = None
    if key_count > 8 * len(keys):
        distinct_keys, keys = np.unique(keys, return_inverse=True)
        key_count = len(distinct_keys)
    sums = np.zeros(key_count, complex)
    np.add.at(sums, keys, values)
    nonzero = np.flatnonzero(sums != 0)
    return nonzero if distinct_keys is None else distinct_keys[nonzero], sums[nonzero]


def _packed(rows: NodeRows) -> dict:
    return {
        "derivatives": rows.derivatives.tobytes(),
        "lengths": rows.lengths.astype(np.int32).tobytes(),
        "listed": rows.listed.tobytes(),
    }


@dataclass(frozen=True)
class Frontier:
    """The open nodes that a job processes, along with the context its tasks need.

    `leads` holds each node's candidate cuts: those likely to split it and its descendants. They
    determine how many splits one pass can make, but never which cut is chosen.
    """

    nodes: Sequence[OpenNode]
    trees: Sequence[np.ndarray]
    specs: Sequence[TreeSpec]
    cuts: Broadcast
    derivatives: DerivativesFn
    leads: Sequence[np.ndarray] = ()
    _usable: dict[int, np.ndarray] = field(default_factory=dict, init=False)

    def rule_and_depth(self, node: OpenNode) -> tuple[SplitRule, int]:
        """Return the split rule of a node's tree, and the node's depth."""
        depth = int(self.trees[node.tree]["depth"][node.node])
        return SplitRule.of(self.specs[node.tree].settings), depth

    def _usable_cuts(self, tree: int) -> np.ndarray:
        if tree not in self._usable:
            self._usable[tree] = self.specs[tree].usable_cuts(self.cuts.value)
        return self._usable[tree]

    @property
    def _cut_type(self) -> np.dtype:
        return self.cuts.value.number_type

    def scan(
        self,
        build_record: Callable[[Frontier, int, NodeRows], dict],
        schema: pa.Schema,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Route a partition's rows to the open nodes and yield one record per non-empty node.

        The whole partition is loaded into memory; `TrainingSet` sizes partitions accordingly.
        Values of features that a tree did not sample are neither shuffled nor counted.
        """
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        offsets, cut_ids = arrays.unpack_binary_with_offsets(
            table["cuts"].combine_chunks(), self._cut_type
        )
        tree_ids, node_ids = np.array(self.nodes).T
        active_trees, tree_idx = np.unique(tree_ids, return_inverse=True)
        forest = Forest([self.trees[tree] for tree in active_trees], absent=-np.inf)
        slot_by_node = np.full(len(forest.tree), -1, np.int32)
        slot_by_node[forest.roots[tree_idx] + node_ids] = np.arange(len(node_ids))
        leaf_blocks = forest.walk(self.cuts.value.coded(offsets, cut_ids))
        slots_by_tree = np.concatenate(
            [slot_by_node[leaves] for _, leaves in leaf_blocks]
        ).T
        for slots, derivatives in zip(
            slots_by_tree, self.derivatives(table).T[active_trees]
        ):
            row_ids = np.flatnonzero((slots >= 0) & (derivatives != 0))
            row_ids = row_ids[slots[row_ids].argsort(kind="stable")]
            distinct_slots, starts = np.unique(slots[row_ids], return_index=True)
            tree_rows = NodeRows(self.cuts.value, offsets, cut_ids, derivatives)
            for slot, node_row_ids in zip(
                distinct_slots.tolist(), np.split(row_ids, starts[1:])
            ):
                record = {
                    "slot": slot,
                    **build_record(self, slot, tree_rows.take(node_row_ids)),
                }
                yield pa.RecordBatch.from_pylist([record], schema)

    def histogram(self, slot: int, rows: NodeRows) -> dict:
        """Return a node's total and per-cut derivative sums, and its size (values plus rows)."""
        sums = rows.histogram()
        total = rows.derivatives.sum()
        usable = self._usable_cuts(self.nodes[slot].tree)
        cut_ids = np.flatnonzero((sums != 0) & usable)
        return {
            "g": total.real,
            "h": total.imag,
            "size": rows.size_within(usable),
            "part": TaskContext.get().partitionId(),
            "listed": cut_ids.astype(self._cut_type).tobytes(),
            "sums": sums[cut_ids].tobytes(),
        }

    def rows(self, slot: int, rows: NodeRows) -> dict:
        """Serialize a node's rows, keeping only the sampled features."""
        return _packed(rows.only(self._usable_cuts(self.nodes[slot].tree)))

    def leading_rows(self, slot: int, rows: NodeRows, room: int) -> dict:
        """Serialize the rows above a node's first `reach` candidates, as many as fit in `room`."""
        num_candidates = len(self.leads[slot])
        rows = rows.only(self._usable_cuts(self.nodes[slot].tree))
        ranks = rows.lowest(self._lead_ranks(slot), num_candidates)
        cumulative_sizes = np.bincount(ranks, rows.lengths + 1, num_candidates)[
            :num_candidates
        ].cumsum()
        num_covered = int(cumulative_sizes.searchsorted(room, "right"))
        return {
            **_packed(rows.take(np.flatnonzero(ranks < num_covered))),
            "reach": num_covered,
        }

    def _lead_ranks(self, slot: int) -> np.ndarray:
        """Map each cut to the rank of the first candidate of the same feature at or below it.

        Cuts with no such candidate map to the number of candidates.
        """
        cuts = self.cuts.value
        candidates = self.leads[slot].astype(np.int64)
        spans = cuts.stops[candidates] - candidates
        ranks = np.full(len(cuts), len(candidates), np.int32)
        candidate_ranks = np.arange(len(candidates), dtype=np.int32)
        np.minimum.at(
            ranks,
            arrays.concat_ranges(candidates, spans),
            candidate_ranks.repeat(spans),
        )
        return ranks

    def _gather(self, rows: pa.Table | None) -> NodeRows:
        """Deserialize and concatenate the shuffled rows from all partitions, if any."""
        dtypes = {"lengths": np.int32, "listed": self._cut_type, "derivatives": complex}
        lengths, cut_ids, derivatives = (
            arrays.unpack_binary(rows[name] if rows else (), dtype)
            for name, dtype in dtypes.items()
        )
        return NodeRows(
            self.cuts.value, arrays.lengths_to_offsets(lengths), cut_ids, derivatives
        )

    def add_histograms(self, partials: pa.Table) -> pa.Table:
        """Merge the partial histograms of a node into one."""
        cut_ids, sums = _sum_by_key(
            arrays.unpack_binary(partials["listed"], self._cut_type),
            arrays.unpack_binary(partials["sums"], complex),
            len(self.cuts.value),
        )
        merged = {name: partials[name].to_numpy().sum() for name in ("g", "h", "size")}
        merged |= {name: partials[name][0].as_py() for name in ("slot", "part")}
        merged |= {
            "listed": cut_ids.astype(self._cut_type).tobytes(),
            "sums": sums.tobytes(),
        }
        return pa.Table.from_pylist([merged], HISTOGRAMS_SCHEMA)

    def subtract_histograms(self, parent: pa.Table, partials: pa.Table) -> pa.Table:
        """Compute a child's histogram by subtracting its sibling's `partials` from `parent`."""
        (sibling,) = self.add_histograms(partials).to_pylist()
        sibling |= {name: -sibling[name] for name in ("g", "h", "size")}
        sibling["sums"] = (-np.frombuffer(sibling["sums"], complex)).tobytes()
        return self.add_histograms(
            pa.Table.from_pylist([*parent.to_pylist(), sibling], HISTOGRAMS_SCHEMA)
        )

    def split(
        self,
        slot: int,
        partials: pa.Table,
        candidate_rows: pa.Table | None,
        task_size: int,
    ) -> dict:
        """Split a node using its histograms, then its descendants as far as `candidate_rows` allow.

        The result includes the size of the last node split. If that node is still too large for one
        task, the result also includes its histogram and candidate cuts for its heavier child.
        """
        node = self.nodes[slot]
        cuts = self.cuts.value
        local_rows = self._gather(candidate_rows)
        (rule, depth), usable = self.rule_and_depth(node), np.flatnonzero(
            self._usable_cuts(node.tree)
        )
        num_covered = candidate_rows["reach"].to_numpy().min() if candidate_rows else 0
        covered_cuts = np.flatnonzero(self._lead_ranks(slot) < num_covered)
        chain = grow_chain(
            rule, depth, usable, *self._sums(partials, usable), local_rows, covered_cuts
        )
        result = {"nodes": chain.nodes.tobytes(), "open": chain.is_open, "leads": b""}
        removed_rows = local_rows.take(chain.settled)
        size = partials["size"].to_numpy().sum() - removed_rows.size
        if not chain.is_open or size <= task_size:
            return result | {"size": size}

        removed_hist = pa.Table.from_pylist(
            [{"slot": slot, **self.histogram(slot, removed_rows)}], HISTOGRAMS_SCHEMA
        )
        remaining_hist = self.subtract_histograms(partials, removed_hist)
        cover_below, cover_above = chain.nodes["cover"][-2:]
        if cover_above < cover_below:
            max_fraction = _TASK_FRACTION_PER_CANDIDATE * task_size / size
            candidates = select_candidate_cuts(
                rule, usable, *self._sums(remaining_hist, usable), max_fraction
            )
            result["leads"] = candidates.astype(self._cut_type).tobytes()
        return result | remaining_hist.to_pylist()[0]

    def _sums(
        self, partials: pa.Table, selected_cuts: np.ndarray
    ) -> tuple[np.ndarray, complex]:
        """Return the derivative sums above each selected cut and in total, from node histograms."""
        histogram = np.zeros(len(self.cuts.value), complex)
        for cut_ids, sums in zip(partials["listed"], partials["sums"]):
            cut_ids = np.frombuffer(cut_ids.as_buffer(), self._cut_type).astype(np.intp)
            histogram[cut_ids] += np.frombuffer(sums.as_buffer(), complex)
        total = complex(partials["g"].to_numpy().sum(), partials["h"].to_numpy().sum())
        return sum_derivatives_above(self.cuts.value, selected_cuts, histogram), total

    def finish(self, node: OpenNode, rows: pa.Table) -> dict:
        """Grow the entire subtree under a node from its rows."""
        usable = self._usable_cuts(node.tree)
        subtree = grow_subtree(*self.rule_and_depth(node), usable, self._gather(rows))
        return {"nodes": subtree.tobytes()}
