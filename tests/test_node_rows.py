from types import SimpleNamespace

import numpy as np
import pytest

from faultsift.operators import arrays
from faultsift.operators.boosting import BoostingSettings
from faultsift.operators.boosting.frontier import Frontier, OpenNode, TreeSpec
from faultsift.operators.boosting.node_rows import NodeRows
from faultsift.operators.boosting.training_set import Cuts


@pytest.fixture
def rows():
    rng = np.random.default_rng(0)
    cuts = Cuts.of(np.arange(40).repeat(2), np.tile([1.0, 2.0], 40))
    present = rng.random((3000, 40)) < 0.5
    cut_ids = (2 * present.nonzero()[1] + rng.integers(2, size=present.sum())).astype(
        cuts.number_type
    )
    derivatives = rng.normal(size=3000) + 1j * rng.random(3000)
    return NodeRows(
        cuts, arrays.lengths_to_offsets(present.sum(axis=1)), cut_ids, derivatives
    )


def test_histogram_excludes_unsampled_features_without_prefiltering(rows, monkeypatch):
    monkeypatch.setattr(
        "pyspark.TaskContext.get", lambda: SimpleNamespace(partitionId=int)
    )
    spec = TreeSpec(BoostingSettings(feature_share=0.5), (1,))
    frontier = Frontier(
        [OpenNode(0, 0)], [], [spec], SimpleNamespace(value=rows.cuts), None
    )
    prefiltered = rows.only(spec.usable_cuts(rows.cuts))
    assert frontier.histogram(0, rows) == frontier.histogram(0, prefiltered)
    assert frontier.histogram(0, rows)["size"] == prefiltered.size < rows.size


def test_histogram_of_small_subset_does_not_copy_rows(rows, monkeypatch):
    small_subset = np.arange(5, 3000, 100)
    large_subset = np.arange(2900)
    assert (
        rows.histogram_of(large_subset).tolist()
        == rows.take(large_subset).histogram().tolist()
    )
    expected = rows.take(small_subset).histogram().tolist()
    monkeypatch.delattr(NodeRows, "take")
    assert rows.histogram_of(small_subset).tolist() == expected
