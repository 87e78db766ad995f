import numpy as np
import pytest

from faultsift.operators import arrays
from faultsift.operators.boosting.forest import (
    NODE_DTYPE,
    Forest,
    Node,
    pack_trees,
    unpack_trees,
)
from faultsift.operators.boosting.training_set import Cuts
from tests import brute_force

WIDTH = 40


def make_random_tree(rng: np.random.Generator, n_splits: int) -> np.ndarray:
    """Build a random tree with the root first and the remaining nodes in shuffled order."""
    node_indices = [0, *rng.permutation(2 * n_splits) + 1]
    tree = np.array([Node(score=rng.normal()) for _ in node_indices], NODE_DTYPE)
    leaves = [0]
    for left, right in zip(node_indices[1::2], node_indices[2::2]):
        parent = leaves.pop(-1 if rng.random() < 0.7 else rng.integers(len(leaves)))
        tree[parent] = Node(
            rng.integers(WIDTH), rng.choice([-1, 0, 1, 1, 2]), left, right
        )
        leaves += [right, left]
    return tree


def to_sparse_rows(matrix: np.ndarray) -> arrays.SparseRows:
    nonzero_mask = matrix != 0
    return arrays.SparseRows(
        arrays.lengths_to_offsets(nonzero_mask.sum(axis=1)),
        nonzero_mask.nonzero()[1],
        matrix[nonzero_mask],
    )


@pytest.mark.parametrize("density", [0, 0.05, 0.2, 1])
def test_sparse_and_dense_traversal_match_brute_force(density):
    rng = np.random.default_rng(0)
    trees = [make_random_tree(rng, n_splits) for n_splits in (0, 1, 5, 60, 200)]
    matrix = rng.integers(-2, 4, (300, WIDTH)) * (rng.random((300, WIDTH)) < density)
    forest = Forest(unpack_trees(pack_trees(trees)))
    actual = (
        np.concatenate([leaves for _, leaves in forest.walk(to_sparse_rows(matrix))])
        - forest.roots
    )
    assert actual.tolist() == [
        [brute_force.find_leaf(tree, row) for tree in trees] for row in matrix
    ]


def test_trees_without_splits_score_every_row():
    forest = Forest([np.array([Node(score=2.0)], NODE_DTYPE)] * 2)
    sums = forest.sum_by_group(
        to_sparse_rows(np.eye(2)), np.array([1.0, 0.5]), np.array([1, 1]), 2
    )
    assert sums.tolist() == [[0, 3], [0, 3]]


def test_binning_preserves_threshold_comparisons():
    cuts = Cuts.of(
        np.array([0, 0, 0, 2, 3, 3]), np.array([-1.0, 0.0, 2.0, 1.0, 0.5, 2.5])
    )
    matrix = np.random.default_rng(1).integers(-3, 4, (200, 5)).astype(float)
    offsets, bin_indices = arrays.unpack_lists(cuts.bin(to_sparse_rows(matrix)))
    restored = cuts.unbin(offsets, bin_indices.to_numpy(), cuts.features).dense(
        np.arange(5), -np.inf
    )
    expected = matrix[:, cuts.features] >= cuts.thresholds
    assert ((restored[:, cuts.features] >= cuts.thresholds) == expected).all()


@pytest.mark.parametrize("height", [0, 1, 64, 333])
def test_traversal_is_independent_of_row_and_tree_batching(monkeypatch, height):
    monkeypatch.setattr("faultsift.operators.boosting.forest._WORDS_PER_STRETCH", 1000)
    monkeypatch.setattr("faultsift.operators.boosting.forest._NODES_PER_GROVE", 1)
    rng = np.random.default_rng(2)
    trees = [make_random_tree(rng, n_splits) for n_splits in (150, 0, 90, 3, 200, 0)]
    values = [0, 0, 0, -2, -1, 0.5, 1, 3, np.nan, np.inf, -np.inf]
    matrix = rng.choice(values, (height, WIDTH))
    weights = rng.random(len(trees))
    sums = Forest(trees).sum_by_group(
        to_sparse_rows(matrix), weights, np.arange(len(trees)), len(trees)
    )
    scores = [
        [tree["score"][brute_force.find_leaf(tree, row)] for tree in trees]
        for row in matrix
    ]
    assert sums.tolist() == [(weights * row).tolist() for row in scores]


def test_binned_and_raw_rows_reach_same_leaves():
    rng = np.random.default_rng(3)
    trees = [make_random_tree(rng, n_splits) for n_splits in (0, 7, 120)]
    cuts = Cuts.of(np.arange(WIDTH).repeat(4), np.tile([-1.0, 0.0, 1.0, 2.0], WIDTH))
    matrix = rng.integers(-2, 4, (200, WIDTH)).astype(float)
    binned_rows = cuts.coded(
        *arrays.unpack_binary_with_offsets(
            cuts.bin_packed(to_sparse_rows(matrix)), cuts.number_type
        )
    )
    forest = Forest(trees, absent=-np.inf)
    actual = (
        np.concatenate([leaves for _, leaves in forest.walk(binned_rows)])
        - forest.roots
    )
    assert actual.tolist() == [
        [brute_force.find_leaf(tree, row) for tree in trees] for row in matrix
    ]
