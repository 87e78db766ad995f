from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from faultsift.llm.curve_search import nearest_neighbours
from faultsift.llm.hilbert import hilbert_keys
from faultsift.sources.tables import from_rows
from tests.llm.building import with_conflicting_columns


def search(spark, rows, every=1, **options):
    df = with_conflicting_columns(
        from_rows(spark, rows, "vec_id bigint, embedding array<float>"), "vector"
    )
    results = {}
    for row in sorted(
        nearest_neighbours(df, col("vec_id") % every == 0, **options).collect()
    ):
        results.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(results[row.query_id])
    return results


def compute_recall(results, vectors):
    hits = 0
    for query_id, neighbours in results.items():
        true_neighbours = np.linalg.norm(vectors - vectors[query_id], axis=1).argsort()[
            1:11
        ]
        hits += len({vec_id for vec_id, _ in neighbours} & set(true_neighbours))
    return hits / (10 * len(results))


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = [bytes(key) for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


def test_window_calibrated_on_probe_queries_generalizes(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 700)
    vectors = np.random.default_rng(0).normal(size=(4000, 24)).astype("f4")
    results = search(spark, enumerate(vectors.tolist()), every=10, probes=40)
    assert len(results) == 400 and compute_recall(results, vectors) >= 0.9


def test_narrow_window_gives_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(150, 32)).repeat(20, axis=0)
    vectors += 0.2 * rng.normal(size=(3000, 32))
    assert (
        compute_recall(
            search(spark, enumerate(vectors.tolist()), 30, curves=8, window=15), vectors
        )
        >= 0.95
    )


def test_handles_invalid_vectors_duplicates_and_ties(spark, either_join):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0],
    ]
    rows = [*enumerate(invalid_vectors, start=-10), (None, [1.0, 1.0])]
    rows += [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [9.0, 9.0]),
        (2, [1.0, 3.0]),
        (3, [5.0, 6.0]),
    ]
    rows += [(n, [1.0, 1.0]) for n in range(10, 400)]
    results = search(spark, rows, k=3)
    assert set(results) == {1, 2, 3, *range(10, 400)}
    assert results[1] == [(2, 1), (10, 1), (11, 1)]
    assert results[3] == [(2, 5), (1, 32**0.5), (10, 41**0.5)]
    assert results[11] == [(10, 0), (12, 0), (13, 0)]
    assert results[399] == [(10, 0), (11, 0), (12, 0)]


def test_handles_fewer_rows_than_k(spark):
    assert search(spark, [(0, [1.0]), (1, [3.0])], every=2) == {0: [(1, 2)]}
    assert (
        search(spark, [(0, [1.0])])
        == search(spark, [(1, [1.0])], 2)
        == search(spark, [])
        == {}
    )
