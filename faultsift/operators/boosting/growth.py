"""Grow all trees of a boosting round together, using Spark jobs over the binned rows.

Every node is split on its best cut. A node's size only determines where that cut is computed
(following Panda et al., "PLANET", 2009):

* Roots and large nodes are split using histograms. Each partition sums its rows' derivatives by
  cut and the partial sums are merged by node, so no rows are shuffled. A large node's histogram is
  materialized, so only its lighter child is aggregated; the heavier one is derived by subtraction.
* Text data produces long chains of unbalanced splits that each remove only a few rows. The heavier
  child's task therefore also receives the rows above its top candidate cuts, as many as fit. It
  keeps splitting while the best cut is among those candidates, which avoids one pass per split.
* A node that is known to fit in one task has its rows shuffled there, and its whole subtree is
  grown locally.

Only tree nodes, their sums and their candidate cuts are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit
from pyspark.sql.pandas.types import from_arrow_schema

from faultsift.operators.boosting.forest import NODE_DTYPE, Node
from faultsift.operators.boosting.frontier import (
    HISTOGRAMS_SCHEMA,
    CANDIDATE_ROWS_SCHEMA,
    ROWS_SCHEMA,
    SPLITS_SCHEMA,
    SUBTREES_SCHEMA,
    DerivativesFn,
    Frontier,
    OpenNode,
    TreeSpec,
)
from faultsift.operators.boosting.training_set import TrainingSet, get_max_task_values
from faultsift.operators.partitioning import (
    materialize,
    get_parallelism,
    release_materialized,
)

# Sentinel `part` of a materialized parent histogram. Partial histograms use their partition ID.
_PARENT = -1


class _Level(NamedTuple):
    """The nodes split in one pass. Below the roots, `derived[i]` is the sibling of `summed[i]`,
    `leads[i]` holds its candidate cuts, and slot i of `parents` is their parent's histogram.
    """

    summed: list[OpenNode]
    derived: list[OpenNode]
    leads: list[np.ndarray]
    parents: DataFrame | None = None


def _attach_subtree(
    trees: list[np.ndarray], leaf: OpenNode, subtree: np.ndarray
) -> list[OpenNode]:
    """Replace a leaf with a subtree, and return the new position of each subtree node."""
    tree, subtree = trees[leaf.tree], subtree.copy()
    subtree["below"] += len(tree) - 1
    subtree["above"] += len(tree) - 1
    trees[leaf.tree] = np.concatenate([tree, subtree[1:]])
    trees[leaf.tree][leaf.node] = subtree[0]
    return [
        leaf,
        *(
            OpenNode(leaf.tree, node)
            for node in range(len(tree), len(trees[leaf.tree]))
        ),
    ]


def _apply_by_slot(
    parts: DataFrame,
    func: Callable[[int, pa.Table], list[dict]],
    schema: pa.Schema,
    num_tasks: int,
) -> DataFrame:
    """Group `parts` by slot, apply `func` to each group, and return the resulting rows."""

    def apply_to_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(func(group["slot"][0].as_py(), group), schema)

    grouped = parts.repartitionById(num_tasks, "slot").groupBy("slot")
    return grouped.applyInArrow(apply_to_group, from_arrow_schema(schema))


def _split_siblings(
    frontier: Frontier, task_size: int, slot: int, parts: pa.Table
) -> list[dict]:
    """Split a summed node and its sibling, if any. Large nodes also return their histogram."""
    candidate_rows = None
    if "reach" in parts.column_names:
        candidate_rows = parts.select(CANDIDATE_ROWS_SCHEMA.names).filter(
            parts["reach"].is_valid()
        )
        parts = parts.select(HISTOGRAMS_SCHEMA.names).filter(parts["reach"].is_null())
    is_parent = parts["part"].to_numpy() == _PARENT
    inputs_by_slot = {slot: (parts, None)}
    if is_parent.any():
        partials = parts.filter(~is_parent)
        sibling_slot = slot + len(frontier.nodes) // 2
        sibling_hist = frontier.subtract_histograms(parts.filter(is_parent), partials)
        inputs_by_slot = {
            slot: (partials, None),
            sibling_slot: (sibling_hist, candidate_rows),
        }
    return [
        frontier.split(node_slot, *inputs_by_slot[node_slot], task_size)
        | {"slot": node_slot, "part": _PARENT}
        for node_slot in inputs_by_slot
    ]


def _finish_subtree(frontier: Frontier, slot: int, rows: pa.Table) -> list[dict]:
    return [{"slot": slot, **frontier.finish(frontier.nodes[slot], rows)}]


class TreeGrower:
    """Grows the trees of one boosting round.

    Args:
        training_set: Provides the cuts and the partitioning.
        rows: The training set's rows, including any columns that `derivatives` reads.
        derivatives: Returns a partition's gradients and hessians as g + ih by row and tree, with 0
            where a tree skips the row.
        specs: The trees to grow.
    """

    def __init__(
        self,
        training_set: TrainingSet,
        rows: DataFrame,
        derivatives: DerivativesFn,
        specs: Sequence[TreeSpec],
    ):
        self._rows = rows
        self._partitions = training_set.partitions
        self._task_values = get_max_task_values(rows.sparkSession)
        self._trees = [np.array([Node()], NODE_DTYPE) for _ in specs]
        self._frontier = Frontier(
            [], self._trees, specs, training_set.cuts, derivatives
        )
        self._may_have_large_nodes = training_set.size > self._task_values
        self._small: list[OpenNode] = []

    def run(self) -> list[np.ndarray]:
        """Grow the trees to completion and return them."""
        self._split_large_nodes()
        if self._small:
            self._finish_small_nodes()
        return self._trees

    def _split_large_nodes(self) -> None:
        """Split the roots, and then the children of large nodes, at least one level per pass."""
        level = _Level([OpenNode(tree, 0) for tree in range(len(self._trees))], [], [])
        materialized_dfs: list[DataFrame] = []
        while level.summed:
            candidates = [np.empty(0, int)] * len(level.summed) + level.leads
            frontier = replace(
                self._frontier, nodes=level.summed + level.derived, leads=candidates
            )
            split_fn = partial(_split_siblings, frontier, self._task_values)
            num_tasks = min(self._partitions, len(level.summed))
            parts_df = self._histograms(level)
            if any(map(len, level.leads)):
                parts_df = parts_df.unionByName(
                    self._leading_rows(level), allowMissingColumns=True
                )
            splits_df = _apply_by_slot(parts_df, split_fn, SPLITS_SCHEMA, num_tasks)
            if self._may_have_large_nodes:
                splits_df = materialize(splits_df)
                materialized_dfs.append(splits_df)
            level = self._next_level(frontier, splits_df)
            while len(materialized_dfs) > (1 if level.summed else 0):
                release_materialized(materialized_dfs.pop(0))

    def _histograms(self, level: _Level) -> DataFrame:
        """Return partial histograms for each summed node, along with the parent histograms."""
        frontier = replace(self._frontier, nodes=level.summed)
        histograms_df = self._scan(frontier, Frontier.histogram, HISTOGRAMS_SCHEMA)
        # Merge in stages (tree aggregation) so no task receives a histogram from every partition.
        num_parts = self._partitions
        fan_in = max(2, self._task_values // max(len(frontier.cuts.value), 1))
        while num_parts > fan_in:
            num_parts = math.ceil(num_parts / fan_in)
            histograms_df = (
                histograms_df.withColumn("part", col("part") % num_parts)
                .groupBy("slot", "part")
                .applyInArrow(
                    lambda t: frontier.add_histograms(t),
                    from_arrow_schema(HISTOGRAMS_SCHEMA),
                )
            )
        return (
            histograms_df
            if level.parents is None
            else histograms_df.unionByName(level.parents)
        )

    def _leading_rows(self, level: _Level) -> DataFrame:
        """Return the rows above each derived node's top candidate cuts, up to one task's worth."""
        frontier = replace(self._frontier, nodes=level.derived, leads=level.leads)
        build_record = partial(
            Frontier.leading_rows, room=self._task_values // self._partitions
        )
        return self._scan(frontier, build_record, CANDIDATE_ROWS_SCHEMA)

    def _next_level(self, frontier: Frontier, splits_df: DataFrame) -> _Level:
        """Apply the splits and return the next level. Children of small nodes are deferred."""
        summed = []
        derived = []
        next_candidates = []
        next_slots = [-1] * len(frontier.nodes)
        splits = splits_df.select("slot", "nodes", "open", "size", "leads").collect()
        for slot, nodes, is_open, size, candidates in sorted(splits):
            attached = _attach_subtree(
                self._trees, frontier.nodes[slot], np.frombuffer(nodes, NODE_DTYPE)
            )
            if not is_open:
                continue
            children = sorted(attached[-2:], key=self._cover)
            rule, depth = frontier.rule_and_depth(children[0])
            splittable = [
                child for child in children if rule.may_split(self._cover(child), depth)
            ]
            if size <= self._task_values:
                self._small += splittable
            elif splittable:
                next_slots[slot] = len(summed)
                summed.append(children[0])
                derived.append(children[1])
                next_candidates.append(
                    np.frombuffer(candidates, frontier.cuts.value.number_type)
                )
        if not summed:
            return _Level([], [], [])
        next_slot = get(lit(next_slots), "slot")
        parents_df = splits_df.select(*HISTOGRAMS_SCHEMA.names).withColumn(
            "slot", next_slot
        )
        return _Level(
            summed, derived, next_candidates, parents_df.where(col("slot") >= 0)
        )

    def _finish_small_nodes(self) -> None:
        """Grow each small node's subtree in one task, assigning heaviest first to balance load."""
        frontier = replace(
            self._frontier, nodes=sorted(self._small, key=self._cover, reverse=True)
        )
        rows_df = self._scan(frontier, Frontier.rows, ROWS_SCHEMA)
        num_tasks = min(
            max(get_parallelism(rows_df.sparkSession), self._partitions),
            len(self._small),
        )
        subtrees_df = _apply_by_slot(
            rows_df, partial(_finish_subtree, frontier), SUBTREES_SCHEMA, num_tasks
        )
        for slot, nodes in sorted(subtrees_df.collect()):
            _attach_subtree(
                self._trees, frontier.nodes[slot], np.frombuffer(nodes, NODE_DTYPE)
            )

    def _cover(self, node: OpenNode) -> float:
        return self._trees[node.tree]["cover"][node.node]

    def _scan(
        self, frontier: Frontier, build_record: Callable, schema: pa.Schema
    ) -> DataFrame:
        scan_fn = partial(frontier.scan, build_record, schema)
        return self._rows.mapInArrow(scan_fn, from_arrow_schema(schema))
