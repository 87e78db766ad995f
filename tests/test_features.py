import math
import random

import numpy as np
import pytest
from pyspark.ml.feature import IDF, CountVectorizerModel, NGram

from faultsift.operators.features import feature_mode, load_feature_model
from faultsift.operators.lookup import BROADCAST_ROWS_SETTING
from faultsift.operators.ngram_counts import estimate_distinct_ngrams
from faultsift.operators.skip_gram import SkipGramSettings, fit_word_vectors
from faultsift.operators.term_ranking import select_terms
from faultsift.operators.tfidf import fit_tfidf
from faultsift.operators.word_vectors import WordVectors
from faultsift.sources.tables import from_rows
from tests.building import collect_column, make_token_df

TEXTS = [["b", "a", "a"], ["a", "c"], ["z"], []]


def test_ties_are_broken_by_term_and_rare_terms_keep_their_index(spark):
    df = make_token_df(spark, TEXTS)
    model = fit_tfidf(df, vocabulary_size=2, min_doc_freq=2)
    terms = sorted(model.terms.collect())
    assert [(row.feature_index, row.term) for row in terms] == list(
        enumerate(["a", "b", "a a", "a c", "b a a"])
    )
    assert [row.idf for row in terms] == pytest.approx([math.log(5 / 3), 0, 0, 0, 0])
    first, *_, last = collect_column(model.transform(df), "features")
    assert first.toArray() == pytest.approx([2 * math.log(5 / 3), 0, 0, 0, 0])
    assert (last.size, last.numNonzeros()) == (5, 0)


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_tfidf_matches_spark_ml(spark, configure, tmp_path, broadcast_rows):
    configure(BROADCAST_ROWS_SETTING, broadcast_rows)
    rng = random.Random(5)
    df = make_token_df(
        spark, [rng.choices("abcde", k=rng.randint(0, 12)) for _ in range(200)]
    )
    fit_tfidf(df, vocabulary_size=40).save(str(tmp_path / "model"))
    model = load_feature_model(spark, str(tmp_path / "model"))
    terms = sorted(model.terms.collect())
    expected_blocks = []
    for n in (1, 2, 3):
        ngrams_df = NGram(n=n, inputCol="tokens", outputCol="grams").transform(df)
        vocabulary = [row.term for row in terms if row.n == n]
        counts_df = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "counts"
        ).transform(ngrams_df)
        idf_model = IDF(minDocFreq=10, inputCol="counts", outputCol="block").fit(
            counts_df
        )
        expected_blocks.append(
            [
                vector.toArray()
                for vector in collect_column(idf_model.transform(counts_df), "block")
            ]
        )
    actual = [
        vector.toArray() for vector in collect_column(model.transform(df), "features")
    ]
    np.testing.assert_allclose(actual, np.hstack(expected_blocks))


def test_features_can_be_restricted_to_selected_terms(spark):
    texts = [(["the", "disk"], "storage"), (["the", "fan"], "cooling")] * 10 + [
        ([], "power")
    ]
    df = from_rows(spark, texts, "tokens array<string>, label string")
    model = fit_tfidf(df).restricted_to(select_terms(df, k=2))
    assert {row.term for row in model.to_rows(model.transform(df)).collect()} == {
        "disk",
        "fan",
    }


@pytest.mark.parametrize("texts", [[], [[], []]])
def test_corpus_without_tokens_yields_no_features(spark, texts):
    df = make_token_df(spark, texts)
    model = fit_tfidf(df)
    assert model.width == 0
    assert model.to_rows(model.transform(make_token_df(spark, TEXTS))).count() == 0
    assert sorted(estimate_distinct_ngrams(df).collect()) == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
    ]


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_mean_vector_denominator_includes_unknown_tokens(
    spark, configure, broadcast_rows
):
    configure(BROADCAST_ROWS_SETTING, broadcast_rows)
    model = WordVectors(
        from_rows(spark, [("a", [1.0, -3.0])], "term string, vector array<float>")
    )
    df = make_token_df(spark, [["a"], ["a", "qq"], ["qq"], [], ["a", "a", "a", "qq"]])
    actual = sorted(model.with_known_count(model.transform(df)).collect())
    assert [list(r.features) for r in actual] == [
        [1, -3],
        [0.5, -1.5],
        [0, 0],
        [0, 0],
        [0.75, -2.25],
    ]
    assert [row.n_known for row in actual] == [1, 1, 0, 0, 3]


def test_word_vectors_cluster_by_topic_regardless_of_partitioning_and_broadcast_limit(
    spark, configure
):
    rng = random.Random(2)
    topics = ["abcdefgh", "stuvwxyz"]
    texts = [
        rng.choices(rng.choice(topics), range(8, 0, -1), k=12) for _ in range(3000)
    ]
    texts += [["rare"] * 9, [], *[["alone"]] * 10]
    settings = SkipGramSettings(16, partitions=2, chunk_tokens=10_000)
    rows_by_term = {
        r.term: r
        for r in fit_word_vectors(
            make_token_df(spark, texts), settings
        ).vectors.collect()
    }
    configure(BROADCAST_ROWS_SETTING, 12)
    refitted_model = fit_word_vectors(
        make_token_df(spark, texts[::-1]).repartition(3), settings
    )
    assert {row.term: row for row in refitted_model.vectors.collect()} == rows_by_term
    assert set(rows_by_term) == {*"".join(topics), "alone"}
    assert rows_by_term["a"].occurrences == sum(text.count("a") for text in texts)
    assert any(rows_by_term["alone"].vector)
    unit_vectors = np.array([rows_by_term[term].vector for term in "".join(topics)])
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    assert (
        min(similarities[:8, :8].min(), similarities[8:, 8:].min())
        > similarities[:8, 8:].max()
    )


def test_word_vectors_require_a_frequent_token(spark):
    with pytest.raises(ValueError, match="No token occurs 10 times"):
        fit_word_vectors(make_token_df(spark, TEXTS), SkipGramSettings())


def test_vector_norms_stay_bounded_with_duplicate_texts_and_repeated_tokens(spark):
    texts = [["a", "b"]] * 5000 + [["c"] * 50_000, ["rare"]]
    rows = fit_word_vectors(
        make_token_df(spark, texts), SkipGramSettings(8)
    ).vectors.collect()
    assert sorted(row[:2] for row in rows) == [("a", 5000), ("b", 5000), ("c", 50_000)]
    assert all(0 < np.linalg.norm(row.vector) < 10 for row in rows)


def test_feature_modes():
    assert [feature_mode("TfIdf"), feature_mode("WORD2VEC")] == ["tfidf", "word2vec"]
    with pytest.raises(ValueError, match="tfidf or word2vec"):
        feature_mode("hashing")
