import pyarrow as pa
import pytest

from faultsift.operators import arrays
from faultsift.operators.tfidf import _VocabularyIndex, fit_tfidf


def test_tfidf_weighting_does_not_rehash_large_vocabulary_per_batch(monkeypatch):
    terms = [f"w{n}" for n in range(99)] + ["w1 w2"]
    entries = pa.table({"feature_index": range(100), "term": terms, "idf": [0.5] * 100})
    vocabulary = _VocabularyIndex(entries)
    monkeypatch.setattr(
        arrays, "positions_in", lambda *_: pytest.fail("All terms were hashed")
    )
    csr = vocabulary.weigh(pa.array([["w1", "w2", "?", "w1"], [], ["w2"]]))
    assert [part.tolist() for part in csr] == [
        [0, 3, 3, 4],
        [1, 2, 99, 2],
        [1, 0.5, 0.5, 0.5],
    ]
