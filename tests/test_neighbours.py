import numpy as np
import pytest

from faultsift.operators import neighbours
from faultsift.sources.tables import from_rows
from tests import brute_force


def search(spark, vectors, **options):
    vectors_df = from_rows(spark, vectors.items(), "term string, vector array<float>")
    result = {}
    for row in sorted(neighbours.nearest_words(vectors_df, **options).collect()):
        result.setdefault(row.term, []).append(
            (row.neighbour, pytest.approx(row.cosine, abs=1e-9))
        )
        assert row.rank == len(result[row.term])
    return result


def test_exact_search_with_clusters_duplicates_and_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_TILE_ROWS", 40)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(8, 5)).repeat(50, axis=0) + 0.3 * rng.normal(
        size=(400, 5)
    )
    vectors = {f"w{n}": point.tolist() for n, point in enumerate(points)}
    vectors |= {f"copy{n}": (points[0] * 2 ** (n % 3)).tolist() for n in range(200)}
    vectors["zero"] = [0.0] * 5
    assert brute_force.nearest_neighbours(vectors, 10) == search(spark, vectors)


@pytest.mark.parametrize("recall", [None, 0.95])
def test_fewer_words_than_neighbours(spark, recall):
    vectors = {"a": [1.0, 0.0], "b": [-1.0, 0.0], "c": [0.0, 2.0]}
    assert brute_force.nearest_neighbours(vectors, 10) == search(
        spark, vectors, recall=recall
    )


def test_only_zero_vectors_returns_no_neighbours(spark):
    assert search(spark, {"zero": [0.0, 0.0]}) == {}
