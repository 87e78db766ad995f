"""Model, sampling and approximate queries, checked by brute force, bounds or test accuracy."""

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import regex

from faultsift.operators.boosting import parameter_grid
from faultsift.queries import desk_sql, features, features_sql, text, text_sql
from tests import brute_force
from tests.comparing import run_sql

HAN_PATTERN = regex.compile(r"(\p{sc=Han}+)")

# Eight candidates like the default grid, with a fifth of the rounds at 5x the learning rate.
SMALL_GRID = parameter_grid(
    learning_rate=(0.4, 0.5), rounds=(10, 20), max_depth=(300, 500)
)


@pytest.fixture(scope="module")
def tables(data_dir):
    return str(data_dir / "sf0.01")


def assert_share(count, total, share):
    assert abs(count - total * share) <= 4 * math.sqrt(total * share * (1 - share))


def assert_beats_majority_baseline(rows, prediction_col, margin):
    """Assert that about 20% of rows are test rows and their accuracy beats the majority class."""
    test_rows = [row for row in rows if row.is_test]
    assert_share(len(test_rows), len(rows), 0.2)
    baseline = max(Counter(row.label for row in rows).values()) / len(rows)
    assert (
        sum(row[prediction_col] == row.label for row in test_rows) / len(test_rows)
        >= baseline + margin
    )


def assert_prediction_is_argmax(rows, labels):
    for row in rows:
        assert min(row.probabilities) >= 0 and sum(row.probabilities) == pytest.approx(
            1
        )
        assert row.predicted_label == labels[np.argmax(row.probabilities)]


def count_rows_by_label(tables, table):
    sql = f"""SELECT label, count(*) AS size FROM {table}
        WHERE text IS NOT NULL AND label IS NOT NULL GROUP BY label ORDER BY size DESC, label"""
    return {row["label"]: row["size"] for row in run_sql(sql, tables).to_pylist()}


def majority_class_share(tables, table):
    class_counts = count_rows_by_label(tables, table).values()
    return max(class_counts) / sum(class_counts)


def test_ngram_estimates_are_within_error_bounds(spark, tables):
    sql = f"{desk_sql.source(desk_sql.CALLS)}, {desk_sql.WHITESPACE_TOKENS}, {desk_sql.VOCABULARY}"
    exact_rows = run_sql(f"{sql} FROM gram_counts", tables).to_pylist()
    frequent = {
        (row.n, row.term): row
        for row in features.approx_frequent_ngrams(spark, tables).collect()
    }
    for n, total, distinct in features.approx_distinct_ngrams(spark, tables).collect():
        counts = {
            row["term"]: row["occurrences"] for row in exact_rows if row["n"] == n
        }
        assert total == sum(counts.values()) and distinct == pytest.approx(
            len(counts), rel=0.05
        )
        for term, count in counts.items():
            if row := frequent.get((n, term)):
                assert (
                    row.total == total
                    and abs(row.occurrences - count) <= total / 2000 <= count
                )
            else:
                assert count < total / 1000


def test_approx_quantiles_are_within_error_bounds(spark, tables):
    sql = f"""SELECT vector FROM ({features_sql.EMBED_DOCUMENTS})
        SEMI JOIN ({desk_sql.CALLS}) USING (call_id)"""
    values = np.array(run_sql(sql, tables)["vector"].to_pylist())
    rows = features.approx_feature_quantiles(spark, tables).collect()
    assert len(rows) == 32 * 15
    for feature, quantile_index, value in rows:
        assert (values[:, feature] < value - 1e-9).mean() <= quantile_index / 16 + 0.01
        assert (values[:, feature] <= value + 1e-9).mean() >= quantile_index / 16 - 0.01


def test_nearest_words(spark, tables):
    vectors = dict(zip(*run_sql("FROM word_vectors", tables).to_pydict().values()))
    expected = {
        (term, rank, neighbour)
        for term, neighbours in brute_force.nearest_neighbours(vectors, 10).items()
        for rank, (neighbour, _) in enumerate(neighbours, start=1)
    }
    assert {
        row[:3] for row in features.nearest_words(spark, tables).collect()
    } == expected
    pairs = {
        (row.term, row.neighbour)
        for row in features.approx_nearest_words(spark, tables).collect()
    }
    assert sum(
        (term, neighbour) in pairs for term, _, neighbour in expected
    ) >= 0.9 * len(expected)


def test_statistical_segmentation_is_lossless(spark, odd_desk):
    cleaned = dict(zip(*run_sql(text_sql.CLEAN_TEXT, odd_desk).to_pydict().values()))
    rows = text.segment_text_statistical(spark, odd_desk).collect()
    assert {row.ticket_id: "".join(row.terms) for row in rows} == cleaned
    assert all(len(row.terms) == len(row.tags) for row in rows)


def test_discovered_words_are_new_and_mostly_occur_in_call_transcripts(
    spark, tables, data_dir
):
    discovered = {row.term for row in text.discover_words(spark, tables).collect()}
    sql = f"{desk_sql.source(desk_sql.CALLS)}, {desk_sql.WHITESPACE_TOKENS} FROM tokens"
    transcript_terms = set(run_sql(sql, data_dir / "sf0.1")["term"].to_pylist())
    assert discovered.isdisjoint(
        run_sql("FROM base_lexicon", tables)["term"].to_pylist()
    )
    assert len(discovered & transcript_terms) > 0.8 * len(discovered) > 0
