import random
from collections import Counter

import numpy as np
import pytest

from faultsift.operators import common_ngrams, tfidf
from tests.building import make_token_df


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    words = ["", "硬盘", "a\x00b", *(f"w{n}" for n in range(300))]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    return [rng.choices(words, weights, k=rng.randrange(20)) for _ in range(600)]


def expected_top_ngrams(texts, size):
    expected = []
    for n in (1, 2, 3):
        grams_by_doc = [
            [" ".join(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]
            for tokens in texts
        ]
        counts = Counter(gram for doc_grams in grams_by_doc for gram in doc_grams)
        doc_freqs = Counter(
            gram for doc_grams in grams_by_doc for gram in set(doc_grams)
        )
        ranked = sorted(counts, key=lambda gram: (-counts[gram], gram))
        expected += [(n, gram, counts[gram], doc_freqs[gram]) for gram in ranked[:size]]
    return expected


def vocabulary(spark, texts, size):
    terms = tfidf.fit_tfidf(make_token_df(spark, texts).repartition(3), size).terms
    return [
        (row.n, row.term, row.occurrences, row.doc_freq)
        for row in sorted(terms.collect())
    ]


def test_vocabulary_is_exact_without_storing_rare_ngrams(spark, texts, monkeypatch):
    row_counts = []
    original_leading_heaps = tfidf._leading_heaps

    def spy_leading_heaps(counts, size):
        row_counts.append(counts.count())
        return original_leading_heaps(counts, size)

    monkeypatch.setattr(tfidf, "_leading_heaps", spy_leading_heaps)
    assert vocabulary(spark, texts, 20) == expected_top_ngrams(texts, 20)
    assert row_counts[0] < 200


def test_falls_back_when_hash_filter_passes_too_few_ngrams(spark, texts, monkeypatch):
    empty_filter = common_ngrams._FrequentHashFilter.of(2, np.empty(0, np.uint32))
    monkeypatch.setattr(common_ngrams, "_find_sieves", lambda *_: {2: empty_filter})
    assert vocabulary(spark, texts, 20) == expected_top_ngrams(texts, 20)


def test_vocabulary_is_filled_when_all_ngrams_are_unique(spark):
    texts = [[], *([f"a{n}", f"b{n}"] for n in range(50))]
    assert vocabulary(spark, texts, 3) == expected_top_ngrams(texts, 3)
