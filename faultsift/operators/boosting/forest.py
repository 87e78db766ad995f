"""Flat array representation of decision trees, and vectorized routing of rows to their leaves.

A text can pass through hundreds of splits in one tree. Rows are therefore routed as bitsets, with
one bit per row, so that each split condition is evaluated for 64 rows at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from faultsift.operators import arrays
from faultsift.operators.arrays import DictionaryEncodedRows, SparseRows

# A tree is an array of nodes with the root first. A row goes to `below` if its feature value is
# less than the threshold, otherwise to `above`. `cover` is the hessian sum of the node's rows; like
# `depth`, it is only kept during training.
NODE_DTYPE = np.dtype(
    [
        ("feature", "<i8"),
        ("threshold", "<f8"),
        ("below", "<i4"),
        ("above", "<i4"),
        ("score", "<f8"),
        ("cover", "<f8"),
        ("depth", "<i8"),
    ]
)
LEAF = -1

_SPLIT_FIELDS = ("feature", "threshold", "below", "above")

_ROWS_PER_WORD = 64

# Approximate batch sizes: bitset words per chunk of routed rows, nodes per tree block, and
# (row, tree) pairs per yielded block of leaf indices.
_WORDS_PER_STRETCH = 1 << 20
_NODES_PER_GROVE = 1 << 15
_PAIRS_PER_BLOCK = 1 << 16


class Node(NamedTuple):
    """One element of a `NODE_DTYPE` array, used to build trees. Defaults to an empty leaf."""

    feature: int = LEAF
    threshold: float = 0.0
    below: int = LEAF
    above: int = LEAF
    score: float = 0.0
    cover: float = 0.0
    depth: int = 0


def pack_trees(trees: Sequence[np.ndarray]) -> pa.Array:
    """Serialize trees to Arrow lists of node structs. A leaf's split fields are null."""
    nodes = np.concatenate(trees)
    is_leaf = nodes["feature"] == LEAF
    return arrays.pack_structs(
        arrays.lengths_to_offsets(np.array([len(tree) for tree in trees])),
        **{name: pa.array(nodes[name], mask=is_leaf) for name in _SPLIT_FIELDS},
        score=pa.array(nodes["score"]),
    )


def unpack_trees(packed: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Deserialize trees produced by `pack_trees`."""
    offsets, fields = arrays.unpack_lists(packed)
    nodes = np.zeros(len(fields), NODE_DTYPE)
    for name in (*_SPLIT_FIELDS, "score"):
        nodes[name] = fields.field(name).fill_null(LEAF).to_numpy()
    return np.split(nodes, offsets[1:-1])


def _resolve_pointers(pointers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's root and distance to it, using pointer jumping. Roots self-reference."""
    distance = (pointers != np.arange(len(pointers))).astype(np.int64)
    while (increment := distance[pointers]).any():
        distance = distance + increment
        pointers = pointers[pointers]
    return pointers, distance


class _TreeBlock:
    """A block of whole trees that are traversed together in level order.

    Args:
        forest: The forest that contains the trees.
        nodes: The slice of the forest's nodes that belongs to these trees.
        split_ids: The split condition ID of each node in the forest.
        default_below: For each node in the forest, whether rows missing its feature go to `below`.
    """

    def __init__(
        self,
        forest: Forest,
        nodes: slice,
        split_ids: np.ndarray,
        default_below: np.ndarray,
    ):
        offset = nodes.start
        is_inner = forest.is_inner[nodes]
        inner = offset + np.flatnonzero(is_inner)
        inner = inner[forest.depth[inner].argsort(kind="stable")]
        branches = forest.above[inner], forest.below[inner]
        children = np.where(default_below[inner], branches, branches[::-1]).ravel()
        # Bitset layout: no rows, all rows, each split's non-default child, then each default child.
        bitset_ids = np.zeros(len(is_inner), np.intp)
        bitset_ids[forest.roots[forest.tree[nodes]] - offset] = 1
        bitset_ids[children - offset] = 2 + np.arange(len(children))
        self._levels = arrays.lengths_to_offsets(
            np.bincount(forest.depth[inner])
        ).tolist()
        self._tests = split_ids[inner]
        self._inner_places = bitset_ids[inner - offset]
        self._leaves = offset + np.flatnonzero(~is_inner)
        self._leaf_places = bitset_ids[~is_inner]
        self._leaf_trees = forest.tree[self._leaves]

    def route(self, split_masks: np.ndarray, out: np.ndarray) -> None:
        """Write each (tree, row) pair's leaf to `out`, given each split's non-default rows."""
        num_words = split_masks.shape[1]
        bitsets = np.empty((2 + 2 * len(self._tests), num_words), np.uint64)
        bitsets[0], bitsets[1] = 0, ~np.uint64(0)
        non_default, default = np.split(bitsets[2:], 2)
        split_masks.take(self._tests, axis=0, out=non_default, mode="clip")
        for start, stop in pairwise(self._levels):
            node_rows = bitsets.take(self._inner_places[start:stop], axis=0)
            mask = non_default[start:stop]
            mask &= node_rows
            np.bitwise_xor(node_rows, mask, out=default[start:stop])

        words = bitsets.take(self._leaf_places, axis=0).ravel()
        nonzero = np.flatnonzero(words != 0)
        words = words[nonzero]
        leaf_idx = nonzero // num_words
        out_offsets = (
            nonzero + (self._leaf_trees[leaf_idx] - leaf_idx) * num_words
        ) * _ROWS_PER_WORD
        leaves, out = self._leaves[leaf_idx], out.ravel()
        while len(words):
            decremented = words - np.uint64(1)
            out[out_offsets + np.bitwise_count(decremented & ~words)] = leaves
            words &= decremented
            remaining = (words != 0).nonzero()[0]
            words = words[remaining]
            out_offsets = out_offsets[remaining]
            leaves = leaves[remaining]


class Forest:
    """A collection of trees whose nodes share one global index.

    Args:
        trees: Arrays of `NODE_DTYPE`.
        absent: The value assumed for features that are missing from a row.
    """

    def __init__(self, trees: Sequence[np.ndarray], absent: float = 0.0):
        nodes = np.concatenate(trees)
        offsets = arrays.lengths_to_offsets(np.array([len(tree) for tree in trees]))
        node_ids = np.arange(len(nodes))
        self.roots = offsets[:-1]
        self.tree = arrays.owners(offsets)
        self.feature = nodes["feature"].copy()
        self.score = nodes["score"].copy()
        self.is_inner = self.feature != LEAF
        self.below = np.where(
            self.is_inner, self.roots[self.tree] + nodes["below"], node_ids
        )
        self.above = np.where(
            self.is_inner, self.roots[self.tree] + nodes["above"], node_ids
        )
        inner = node_ids[self.is_inner]
        self.parent = node_ids.copy()
        self.parent[self.below[inner]] = self.parent[self.above[inner]] = inner
        self.depth = _resolve_pointers(self.parent)[1]

        # Deduplicate split conditions across nodes, and order them by feature and threshold.
        self._tested, columns = np.unique(self.feature[inner], return_inverse=True)
        thresholds, ranks = np.unique(nodes["threshold"][inner], return_inverse=True)
        split_ids = np.zeros(len(nodes), np.intp)
        split_keys, split_ids[inner] = np.unique(
            columns << 32 | ranks, return_inverse=True
        )
        columns = split_keys >> 32
        thresholds = thresholds[split_keys & 0xFFFFFFFF]

        # A feature's thresholds divide its values into bins. A row takes the non-default branch if
        # its bin and the `absent` value are on opposite sides of the split's threshold.
        self._first_bands = arrays.lengths_to_offsets(np.bincount(columns) + 1)
        upper_bins = np.arange(len(split_keys)) + columns + 1
        self._floors = np.full(self._first_bands[-1], -np.inf)
        self._floors[upper_bins] = thresholds
        self._turning_bands = (
            upper_bins,
            self._first_bands[columns + (absent < thresholds)],
        )

        block_size = max(_NODES_PER_GROVE, len(self._floors))
        starts = self.roots[np.unique(self.roots // block_size, return_index=True)[1]]
        bounds = [*starts.tolist(), len(nodes)]
        default_below = absent < nodes["threshold"]
        self._groves = [
            _TreeBlock(self, slice(*span), split_ids, default_below)
            for span in pairwise(bounds)
        ]
        num_bitsets = max(
            block_size, int(np.diff(bounds).max()), len(trees) * _ROWS_PER_WORD
        )
        self._step = max(_WORDS_PER_STRETCH // num_bitsets, 1) * _ROWS_PER_WORD

    def walk(
        self, rows: SparseRows | DictionaryEncodedRows
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start row and the (row, tree) leaf indices of each block of rows."""
        step = _PAIRS_PER_BLOCK // len(self.roots) + 1
        for start, leaves in self._route(rows):
            for row in range(0, max(leaves.shape[1], 1), step):
                yield start + row, np.ascontiguousarray(leaves[:, row : row + step].T)

    def sum_by_group(
        self,
        rows: SparseRows | DictionaryEncodedRows,
        weights: np.ndarray,
        groups: np.ndarray,
        group_count: int,
    ) -> np.ndarray:
        """Return the weighted sum of leaf scores for each row and group of trees."""
        sums = np.zeros((group_count, len(rows.offsets) - 1))
        for start, leaves in self._route(rows):
            chunk_sums = sums[:, start : start + self._step]
            for group, scores in zip(
                groups.tolist(), self.score[leaves] * weights[:, None]
            ):
                chunk_sums[group] += scores
        return np.ascontiguousarray(sums.T)

    def _route(
        self, rows: SparseRows | DictionaryEncodedRows
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start row and the (tree, row) leaf indices of each chunk of rows."""
        get_bins = self._band_finder(rows)
        for start in range(0, max(len(rows.offsets) - 1, 1), self._step):
            offsets = rows.offsets[start : start + self._step + 1]
            split_masks = self._turning(
                np.diff(offsets), get_bins(slice(offsets[0], offsets[-1]))
            )
            leaves = np.empty(
                (len(self.roots), split_masks.shape[1] * _ROWS_PER_WORD), np.intp
            )
            for block in self._groves:
                block.route(split_masks, leaves)
            yield start, leaves[:, : len(offsets) - 1]

    def _band_finder(
        self, rows: SparseRows | DictionaryEncodedRows
    ) -> Callable[[slice], np.ndarray]:
        """Return a function that maps a slice of the rows' entries to their bins."""
        if isinstance(rows, SparseRows):
            return lambda entries: self._bands(
                rows.columns[entries], rows.values[entries]
            )
        bin_by_code = self._bands(rows.columns, rows.values)
        return lambda entries: bin_by_code.take(rows.codes[entries])

    def _bands(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Find each value's bin by binary search. Unused features map to one past the last bin."""
        bins = np.full(len(features), len(self._floors))
        columns = arrays.positions_in_sorted(features, self._tested)
        used = np.flatnonzero(columns >= 0)
        columns = columns[used].astype(np.intp)
        values = values[used]
        bin_idx = self._first_bands[columns]
        last_bin = self._first_bands[columns + 1] - 1
        for power in reversed(
            range(int((last_bin - bin_idx).max(initial=0)).bit_length())
        ):
            probe = np.minimum(bin_idx + (1 << power), last_bin)
            bin_idx = probe - (probe - bin_idx) * (values < self._floors[probe])
        bins[used] = bin_idx
        return bins

    def _turning(self, lengths: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Return, for each split condition, the bitset of rows that take the non-default branch."""
        words, bits = np.divmod(np.arange(len(lengths)), _ROWS_PER_WORD)
        prefix_xor = np.zeros(
            (words.max(initial=0) + 1, len(self._floors) + 2), np.uint64
        )
        flat_idx = (words * prefix_xor.shape[1] + 1).repeat(lengths) + bins
        np.add.at(
            prefix_xor.ravel(),
            flat_idx,
            (np.uint64(1) << bits.astype(np.uint64)).repeat(lengths),
        )
        # A row falls in at most one bin per feature, so XORing the prefix XORs at both ends of a
        # range of that feature's bins gives the rows in the range.
        prefix_xor = np.ascontiguousarray(
            np.bitwise_xor.accumulate(prefix_xor, axis=1, out=prefix_xor).T
        )
        at_split, at_boundary = (
            prefix_xor.take(ends, axis=0) for ends in self._turning_bands
        )
        return np.bitwise_xor(at_split, at_boundary, out=at_split)
