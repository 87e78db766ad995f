import math
from collections import Counter
from itertools import pairwise

import pytest

from faultsift.llm.quality_rules import (
    LikelihoodRatio,
    fit_likelihood_ratio,
    evaluate_quality,
)
from tests.llm.building import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
)

# n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words
EXPECTED_COUNTS = {
    None: (0, 0, 0, 0, 0),
    "": (0, 0, 0, 0, 0),
    " \n \n\t": (0, 0, 0, 0, 0),
    "𠮷 é <b>#": (2, 7, 3, 0, 0),
    "a a a": (3, 3, 0, 0, 0),
    "a a a a": (4, 4, 0, 0, 4),
    "a b c x a\nb\tc A b c": (10, 10, 0, 0, 6),
    "x\n\nx\nx \n\nx\r": (4, 4, 0, 1, 4),
}


def test_counts_match_hand_computed_values(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [*enumerate(EXPECTED_COUNTS), (5, "a a a a")]),
        "n_words",
        "kept",
    )
    quality_df = evaluate_quality(
        docs, LikelihoodRatio((0,)), min_words=3, max_repeat_percent=60
    )
    rows_by_id = collect_by_id(quality_df)
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert {
        row.text: tuple(row[name] for name in count_columns)
        for row in rows_by_id.values()
    } == EXPECTED_COUNTS
    assert sorted(doc_id for doc_id, row in rows_by_id.items() if row.kept) == [4, 6]
    assert quality_df.count() == len(EXPECTED_COUNTS) + 1
    assert_conflicting_columns_preserved(rows_by_id[0])


def test_log_ratios_match_unhashed_ngram_reference(spark):
    target_texts = ["the cat sat", "the cat ran", None]
    raw_texts = [*target_texts, "buy buy buy now", "buy buy buy now", "the dog sat", ""]

    def ngrams(text):
        return [*(text or "").split(), *pairwise((text or "").split())]

    target_counts, raw_counts = (
        Counter(gram for text in texts for gram in ngrams(text))
        for texts in (target_texts, raw_texts)
    )
    scale = target_counts.total() / raw_counts.total()
    target_df, raw_df = (
        make_documents(spark, enumerate(texts)) for texts in (target_texts, raw_texts)
    )
    model = fit_likelihood_ratio(target_df, raw_df, prior=0.5)
    quality_df = evaluate_quality(raw_df, model, min_words=1, min_log_ratio=0.1)
    for row in quality_df.collect():
        log_ratios = [
            math.log((target_counts[g] + 0.5) / (raw_counts[g] * scale + 0.5))
            for g in ngrams(row.text)
        ]
        assert row.log_ratio == pytest.approx(
            sum(log_ratios) / max(len(log_ratios), 1), abs=1e-6
        )
        assert row.kept == (row.text in target_texts[:2])


def test_long_text_is_fully_evaluated_without_python_udfs_or_shuffles(spark, tmp_path):
    text = " ".join(map(str, [*range(300_003), 1, 2, 3]))
    make_documents(spark, [(0, text)]).write.parquet(f"{tmp_path}/long")
    quality_df = evaluate_quality(
        spark.read.parquet(f"{tmp_path}/long"), LikelihoodRatio((0,) * 50_000)
    )
    assert quality_df.where("kept").select("n_words", "n_repeat_words").first() == (
        300_006,
        6,
    )
    assert not any(
        operator in get_physical_plan(quality_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_empty_corpus_yields_zero_log_ratios(spark):
    empty_df = make_documents(spark, [])
    non_empty_df = make_documents(spark, [(0, "a b")])
    for target_df, raw_df in ((empty_df, non_empty_df), (non_empty_df, empty_df)):
        assert fit_likelihood_ratio(target_df, raw_df, buckets=4) == LikelihoodRatio(
            (0,) * 4
        )
    assert evaluate_quality(empty_df, LikelihoodRatio((0,))).count() == 0
