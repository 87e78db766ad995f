"""Split scoring, and subtree growth from rows that fit in a single task.

A row's gradient g and hessian h are always summed together, so they are stored as one complex
number g + ih, which halves the number of passes over the arrays.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from faultsift.operators.boosting.forest import NODE_DTYPE, Node
from faultsift.operators.boosting.node_rows import NodeRows
from faultsift.operators.boosting.settings import BoostingSettings
from faultsift.operators.boosting.training_set import Cuts

# Gains and covers below the first value are rounding noise. The second is the relative tie tolerance.
_NOISE_TOLERANCE = 1e-6
_TIE_TOLERANCE = 1e-9

# With fewer cuts than this, pruning them for a small node costs more than it saves.
_MIN_CUTS_TO_PRUNE = 4096

# Maximum number of candidate cuts selected for a node's descendants.
_MAX_CANDIDATE_CUTS = 16_384


@dataclass(frozen=True)
class SplitRule:
    """Computes leaf scores and split gains for one tree."""

    settings: BoostingSettings
    min_cover: float
    min_gain: float

    @classmethod
    def of(cls, settings: BoostingSettings) -> SplitRule:
        """Create a rule from the settings, with a tolerance for rounding error."""
        min_cover = max(settings.min_child_weight, _NOISE_TOLERANCE)
        return cls(
            settings,
            min_cover * (1 - _TIE_TOLERANCE),
            max(settings.min_gain, _NOISE_TOLERANCE),
        )

    def leaf(self, node_sum: complex, depth: int) -> Node:
        """Create a leaf from the derivative sum of its rows."""
        numerator = max(abs(node_sum.real) - self.settings.l1, 0.0) * (
            1 if node_sum.real < 0 else -1
        )
        score = (
            self.settings.learning_rate
            * numerator
            / max(node_sum.imag + self.settings.l2, _NOISE_TOLERANCE)
        )
        return Node(score=score or 0.0, cover=node_sum.imag, depth=depth)

    def may_split(self, cover: float, depth: int) -> bool:
        """Return whether a node has enough cover to split and is below the maximum depth."""
        return depth < self.settings.max_depth and cover >= 2 * self.min_cover

    def allows(self, sums_above: np.ndarray, node_sum: complex) -> np.ndarray:
        """Return a mask of the cuts that leave at least `min_cover` in both children."""
        return (sums_above.imag >= self.min_cover) & (
            sums_above.imag <= node_sum.imag - self.min_cover
        )

    def _merit(self, sums: np.ndarray | complex) -> np.ndarray:
        shrunk_gradient = np.maximum(abs(sums.real) - self.settings.l1, 0.0)
        return shrunk_gradient * shrunk_gradient / (sums.imag + self.settings.l2)

    def gains(self, sums_above: np.ndarray, node_sum: complex) -> np.ndarray:
        """Return the split gain of each allowed cut."""
        return (
            self._merit(sums_above)
            + self._merit(node_sum - sums_above)
            - self._merit(node_sum)
        )

    def best(self, gains: np.ndarray) -> int | None:
        """Return the index of the highest gain (first on ties), or None if none exceeds `min_gain`."""
        max_gain = gains.max(initial=0.0)
        return (
            int((gains >= max_gain * (1 - _TIE_TOLERANCE)).argmax())
            if max_gain > self.min_gain
            else None
        )


def sum_derivatives_above(
    cuts: Cuts, cut_ids: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Return the derivative sum of the rows above each cut in `cut_ids`."""
    prefix_sums = np.empty(len(cuts) + 1, complex)
    prefix_sums[0] = 0
    histogram.cumsum(out=prefix_sums[1:])
    return prefix_sums[cuts.stops[cut_ids]] - prefix_sums[cut_ids]


def _split_leaf(
    rule: SplitRule,
    nodes: list[Node],
    node_id: int,
    cuts: Cuts,
    cut: int,
    *child_sums: complex,
) -> None:
    """Replace the leaf `nodes[node_id]` with a split on `cut` and append its two child leaves."""
    feature = cuts.features[cut]
    threshold = cuts.thresholds[cut]
    child_id = len(nodes)
    nodes[node_id] = nodes[node_id]._replace(
        feature=feature, threshold=threshold, below=child_id, above=child_id + 1
    )
    nodes += [
        rule.leaf(child_sum, nodes[node_id].depth + 1) for child_sum in child_sums
    ]


def select_candidate_cuts(
    rule: SplitRule,
    active_cuts: np.ndarray,
    sums_above: np.ndarray,
    node_sum: complex,
    max_fraction: float,
) -> np.ndarray:
    """Return the cuts likely to split a node's descendants, most likely first.

    Cuts with more than `max_fraction` of the cover above them are excluded. The ranking by gain is
    interleaved with the ranking by gain per cover, whose top cuts stay useful longer and affect few rows.
    """
    is_eligible = rule.allows(sums_above, node_sum) & (
        sums_above.imag <= max_fraction * node_sum.imag
    )
    active_cuts, sums_above = active_cuts[is_eligible], sums_above[is_eligible]
    gains = rule.gains(sums_above, node_sum)
    # Rounding plus a stable sort keeps tied cuts in the order in which they would be chosen.
    rankings = [
        np.argsort(-metric.astype(np.float32), kind="stable")[:_MAX_CANDIDATE_CUTS]
        for metric in (gains, gains / sums_above.imag)
    ]
    interleaved = np.column_stack(rankings).ravel()
    return active_cuts[
        interleaved[
            np.sort(np.unique(interleaved, return_index=True)[1])[:_MAX_CANDIDATE_CUTS]
        ]
    ]


class SplitChain(NamedTuple):
    """A subtree with at most one unfinished split, and the indices of the rows assigned to a leaf.

    If `is_open` is true, the last two nodes are the children of the unfinished split.
    """

    nodes: np.ndarray
    is_open: bool
    settled: np.ndarray


def grow_chain(
    rule: SplitRule,
    depth: int,
    active_cuts: np.ndarray,
    sums_above: np.ndarray,
    node_sum: complex,
    local_rows: NodeRows,
    local_cuts: np.ndarray,
) -> SplitChain:
    """Split a node on its best cut, then repeat on the lower child while all rows above the cut are local.

    Args:
        rule: The tree's split rule.
        depth: The depth of the node in its tree.
        active_cuts: The cuts that the tree may use.
        sums_above: The derivative sum of all the node's rows above each active cut.
        node_sum: The derivative sum of all the node's rows.
        local_rows: The locally available subset of the node's rows; may be empty.
        local_cuts: The cuts, in ascending order, above which all the node's rows are in `local_rows`.
    """
    cuts = local_rows.cuts
    nodes = [rule.leaf(node_sum, depth)]
    node_id = 0
    cut_index = local_rows.narrowed(local_cuts)
    is_assigned = np.zeros(len(local_rows), bool)
    is_open = False
    while rule.may_split(node_sum.imag, nodes[node_id].depth):
        allowed = rule.allows(sums_above, node_sum).nonzero()[0]
        active_cuts = active_cuts[allowed]
        sums_above = sums_above[allowed]
        best = rule.best(rule.gains(sums_above, node_sum))
        if best is None:
            break
        cut = active_cuts[best]
        node_sum = node_sum - complex(sums_above[best])
        _split_leaf(
            rule, nodes, node_id, cuts, cut, node_sum, complex(sums_above[best])
        )
        if is_open := cut not in local_cuts:
            break
        row_ids = cut_index.holders(local_cuts.searchsorted(cut))
        node_id = len(nodes) - 2
        child_rows = local_rows.take(row_ids[~is_assigned[row_ids]])
        is_assigned[row_ids] = True
        child_sums = sum_derivatives_above(cuts, active_cuts, child_rows.histogram())
        sums_above -= child_sums
        if rule.may_split(nodes[-1].cover, nodes[-1].depth):
            child_cuts = active_cuts[
                rule.allows(child_sums, child_rows.derivatives.sum())
            ]
            _grow_from_node(
                rule,
                nodes,
                node_id + 1,
                child_rows.narrowed(child_cuts),
                np.arange(len(child_cuts)),
            )
    return SplitChain(np.array(nodes, NODE_DTYPE), is_open, np.flatnonzero(is_assigned))


def grow_subtree(
    rule: SplitRule, depth: int, cut_mask: np.ndarray, rows: NodeRows
) -> np.ndarray:
    """Grow a subtree by recursively splitting on the best cut until no valid split remains.

    Args:
        rule: The tree's split rule.
        depth: The depth of the node in its tree.
        cut_mask: Selects the cuts of the features that the tree may use.
        rows: All the node's rows.
    """
    nodes = [rule.leaf(rows.derivatives.sum(), depth)]
    _grow_from_node(rule, nodes, 0, rows, np.flatnonzero(cut_mask))
    return np.array(nodes, NODE_DTYPE)


def _grow_from_node(
    rule: SplitRule,
    nodes: list[Node],
    root_id: int,
    rows: NodeRows,
    active_cuts: np.ndarray,
) -> None:
    """Grow the subtree under `nodes[root_id]` using `active_cuts`.

    Uses histogram subtraction: only the smaller child is summed, and the larger one is derived from
    the parent. A long chain of splits that each separate a few rows thus costs about one pass over the rows.
    """
    cuts = rows.cuts
    sums_above = sum_derivatives_above(cuts, active_cuts, rows.histogram())
    stack = [
        (
            root_id,
            np.arange(len(rows)),
            complex(rows.derivatives.sum()),
            active_cuts,
            sums_above,
        )
    ]
    while stack:
        node_id, row_ids, node_sum, active_cuts, sums_above = stack.pop()
        if not rule.may_split(node_sum.imag, nodes[node_id].depth):
            continue
        allowed = rule.allows(sums_above, node_sum).nonzero()[0]
        active_cuts = active_cuts[allowed]
        sums_above = sums_above[allowed]
        best = rule.best(rule.gains(sums_above, node_sum))
        if best is None:
            continue
        if len(cuts) > max(8 * len(active_cuts), _MIN_CUTS_TO_PRUNE) and 2 * len(
            row_ids
        ) < len(rows):
            _grow_from_node(
                rule,
                nodes,
                node_id,
                rows.take(row_ids).narrowed(active_cuts),
                np.arange(len(active_cuts)),
            )
            continue

        cut = active_cuts[best]
        best_sum_above = complex(sums_above[best])
        _split_leaf(
            rule, nodes, node_id, cuts, cut, node_sum - best_sum_above, best_sum_above
        )
        if not any(rule.may_split(child.cover, child.depth) for child in nodes[-2:]):
            continue
        is_above = rows.lie_above(cut, row_ids)
        larger = (len(nodes) - 2, row_ids[~is_above], node_sum - best_sum_above)
        smaller = (len(nodes) - 1, row_ids[is_above], best_sum_above)
        if len(smaller[1]) > len(larger[1]):
            smaller, larger = larger, smaller
        smaller_sums = sum_derivatives_above(
            cuts, active_cuts, rows.histogram_of(smaller[1])
        )
        # Process the smaller child first to keep the stack shallow.
        stack += [
            (*larger, active_cuts, sums_above - smaller_sums),
            (*smaller, active_cuts, smaller_sums),
        ]
