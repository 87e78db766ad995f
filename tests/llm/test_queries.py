"""Test queries on full tables with edge-case rows against SQL, brute force or held-out labels."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from faultsift.llm import queries, queries_sql
from tests.comparing import assert_same_rows
from tests.llm.building import collect_by_id


def run_sql(sql, data_path):
    with duckdb.connect() as connection:
        for name in queries.SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_path}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def pairs(sql, data_path):
    return dict(zip(*run_sql(sql, data_path).to_pydict().values()))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_verdicts, queries_sql.QUALITY_COUNTS),
        (queries.similar_documents, queries_sql.SIMILAR_DOCUMENTS),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.texts_without_boilerplate, queries_sql.TEXTS_WITHOUT_BOILERPLATE),
    ],
    ids=["quality counts", "similar documents", "archived pages", "boilerplate"],
)
def test_query_matches_reference_sql(spark, odd_corpus, query, sql):
    expected = run_sql(sql, odd_corpus)
    assert_same_rows(
        query(spark, odd_corpus).select(*expected.column_names).toArrow(), expected
    )


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, odd_corpus):
    vectors = pairs(
        "SELECT vec_id, embedding FROM embeddings WHERE vec_id >= 0", odd_corpus
    )
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = queries.nearest_embeddings(spark, odd_corpus).collect()
    assert sorted(row[:2] for row in rows) == [
        (query_id, rank)
        for query_id in sorted(ids[ids % 100 == 0])
        for rank in range(1, 11)
    ]
    hits = 0
    for row in rows:
        distances = np.linalg.norm(matrix - vectors[row.query_id], axis=1)
        assert row.score == pytest.approx(distances[ids == row.vec_id][0], abs=1e-12)
        hits += row.vec_id in ids[distances.argsort()[1:11]]
    assert hits >= 0.9 * len(rows)


@pytest.mark.parametrize(
    ("query", "label", "folds", "held_out", "floor"),
    [
        (queries.quality_scores, "quality", 3, 1, 0.95),
        (queries.toxicity_scores, "toxic", 5, 0, 0.85),
    ],
    ids=["quality", "toxicity"],
)
def test_held_out_precision_and_recall_for_both_classes(
    spark, data_dir, query, label, folds, held_out, floor
):
    data_path = str(data_dir / "sf0.1")
    rows = collect_by_id(query(spark, data_path))
    true_labels = pairs(f"SELECT doc_id, {label} FROM labels", data_path)
    assert len(rows) == len(run_sql("SELECT doc_id FROM documents", data_path))
    for doc_id, row in rows.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % folds == held_out)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    confusion = Counter(
        (true_label, rows[doc_id].predicted)
        for doc_id, true_label in true_labels.items()
        if rows[doc_id].held_out
    )
    for class_id in (0, 1):
        assert confusion[class_id, class_id] >= floor * (
            confusion[class_id, 0] + confusion[class_id, 1]
        )
        assert confusion[class_id, class_id] >= floor * (
            confusion[0, class_id] + confusion[1, class_id]
        )


def test_rules_and_language_models_prefer_high_quality_documents(spark, data_dir):
    data_path = str(data_dir / "sf0.01")
    true_labels = pairs("SELECT doc_id, quality FROM labels", data_path)
    good_ids, bad_ids = (
        [doc_id for doc_id, quality in true_labels.items() if quality == label]
        for label in (1, 0)
    )
    verdicts = collect_by_id(queries.quality_verdicts(spark, data_path))
    assert all(
        verdicts[doc_id].kept != verdicts[doc_id].base_failed for doc_id in good_ids
    )
    assert (
        np.mean(
            [
                verdicts[doc_id].kept
                for doc_id in bad_ids
                if not verdicts[doc_id].base_failed
            ]
        )
        < 0.2
    )
    scores = collect_by_id(queries.cross_entropy_scores(spark, data_path))
    assert scores.keys() == verdicts.keys()
    good_score_p95 = np.quantile([scores[doc_id].score for doc_id in good_ids], 0.95)
    assert np.mean([scores[doc_id].score > good_score_p95 for doc_id in bad_ids]) > 0.9


def test_source_mix_approximates_target_sizes(spark, odd_corpus):
    rows = queries.source_mix(spark, odd_corpus).collect()
    sizes = pairs(
        f"SELECT doc_id, n_words FROM ({queries_sql.QUALITY_COUNTS})", odd_corpus
    )
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    sources = sorted(
        {row.source for row in rows}, key=lambda source: (source is None, source)
    )
    rows_by_source = {
        source: [row for row in rows if row.source == source] for source in sources
    }
    caps = {
        source: 3 * sum(row.size for row in rows_by_source[source])
        for source in sources
    }
    weights, remaining_budget = {
        source: i % 3 + 1 for i, source in enumerate(sources)
    }, sum(sizes.values())
    while capped_sources := [
        s
        for s in weights
        if remaining_budget * weights[s] / sum(weights.values()) > caps[s]
    ]:
        remaining_budget -= caps[capped_sources[0]]
        del weights[capped_sources[0]]
    for source, source_rows in rows_by_source.items():
        target = (
            remaining_budget * weights[source] / sum(weights.values())
            if source in weights
            else caps[source]
        )
        assert all(
            (3 * row.source_size, row.target) == (caps[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)


def test_sampled_pieces_are_lossless(spark, odd_corpus):
    rows = collect_by_id(queries.sampled_pieces(spark, odd_corpus))
    for doc_id, text in pairs("SELECT doc_id, text FROM documents", odd_corpus).items():
        assert rows[doc_id].is_lossless and bool(rows[doc_id].n_pieces) == bool(text)
