import pyarrow as pa
import pytest

from faultsift.operators import arrays
from faultsift.operators.word_vectors import _EmbeddingIndex


def test_mean_pooling_does_not_rehash_large_vocabulary_per_batch(monkeypatch):
    vectors = [[float(n), -2.0 * n] for n in range(100)]
    index = _EmbeddingIndex(
        2, pa.table({"term": list(map(str, range(100))), "vector": vectors})
    )
    monkeypatch.setattr(
        arrays, "positions_in", lambda *_: pytest.fail("All terms were hashed")
    )
    means = index.means(pa.array([["1", "?", "4", "1"], [], None, ["99"]]))
    assert means.tolist() == [[1.5, -3], [0, 0], [0, 0], [99, -198]]
