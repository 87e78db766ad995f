import math

import numpy as np
import pytest
from pyspark.sql.functions import lit, unhex

from faultsift.llm.compression_classifier import fit_compression_classifier
from faultsift.llm.labelled import sample_labelled_documents
from faultsift.llm.toxicity import fit_toxicity
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    make_documents,
    labels,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)

# Synthetic test vocabulary: words that make a text toxic.
INSULTS = ["blockhead", "Blockheads", "DUNCE", "你笨蛋吗", "笨蛋"]


def make_labelled_sample(spark, texts, label_values, **limits):
    docs_df = make_documents(spark, enumerate(texts))
    labels_df = labels(spark, enumerate(label_values))
    return sample_labelled_documents(
        with_conflicting_columns(docs_df, "label", "draw"), labels_df, "label", **limits
    )


def make_story(seed, num_sentences, insult=None):
    sentences = [f"{prose((seed, n), 6)}." for n in range(num_sentences)]
    if insult:
        sentences.insert(num_sentences // 2, f"{prose(seed, 3)} {insult}!")
    return " ".join(sentences)


def shouting(seed, count):
    return prose(seed, count).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def toxicity(spark):
    insults = [INSULTS[n // 5 % 5] if n % 5 == 0 else None for n in range(300)]
    texts = [make_story(n, 1 + n % 20, insult) for n, insult in enumerate(insults)]
    mislabelled_ids = (1, 2, 3)
    toxic_labels = [
        int(bool(insult) or n in mislabelled_ids) for n, insult in enumerate(insults)
    ]
    return fit_toxicity(make_labelled_sample(spark, texts, toxic_labels))


@pytest.fixture(scope="module")
def quality(spark):
    """Return a compression classifier trained with 10% label noise."""
    texts = [(prose if n % 2 else shouting)(n, 150) for n in range(1200)]
    return fit_compression_classifier(
        make_labelled_sample(spark, texts, [n % 2 ^ (n % 20 < 2) for n in range(1200)])
    )


def test_sample_respects_limits_and_drops_invalid_labels(spark):
    docs_df = make_documents(
        spark,
        [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (4, "c"), (5, None), (None, "d")],
    )
    labels_df = labels(
        spark,
        [(1, 1), (1, 1), (2, 1), (3, 0), (3, 1), (4, 7), (4, None), (5, 0), (None, 1)],
    )
    sample = sample_labelled_documents(docs_df, labels_df, "label").collect()
    assert sorted(row[:2] for row in sample) == [(b"", 0), (b"a", 1)]
    texts = [f"{n:010}" for n in range(50)]
    row_limited_sample = make_labelled_sample(
        spark, texts, [1] * 50, max_rows=7
    ).collect()
    assert len(row_limited_sample) == 7
    assert sorted(
        make_labelled_sample(spark, texts, [1] * 50, max_bytes=79).collect()
    ) == sorted(row_limited_sample)


def test_locates_offending_sentence_from_document_level_labels(spark, toxicity):
    texts = [
        f"é𠮷 {make_story(-n, 30, insult)}"
        for n, insult in enumerate([*INSULTS, "blockheaded", "大笨蛋啊"])
    ]
    for row in toxicity.transform(make_documents(spark, enumerate(texts))).collect():
        (span,) = row.offending
        assert row.predicted == 1 and span.sentence.endswith("! ")
        assert row.text[span.start : span.stop] == span.sentence


def test_sentence_scores_combine_by_noisy_or(spark, toxicity):
    row = toxicity.transform(
        make_documents(spark, [(0, "A dunce? Fine.\nblockhead")])
    ).first()
    assert [span[:2] for span in row.offending] == [(0, 9), (15, 24)]
    non_toxic_prob = math.exp(-toxicity.leak) * math.prod(
        1 - span.score for span in row.offending
    )
    assert 1 - row.score == pytest.approx(non_toxic_prob)


def test_toxicity_prediction_is_robust_to_text_length(spark, toxicity):
    long_text = "All is well. " * 150_000
    texts = [
        long_text,
        f"{long_text} dunce",
        *(make_story(-n, 20) for n in range(1, 200)),
    ]
    rows = collect_by_id(
        toxicity.transform(make_documents(spark, enumerate(texts))).drop("text")
    )
    assert [doc_id for doc_id, row in rows.items() if row.predicted] == [1]


def test_compression_scores_are_calibrated_on_unseen_texts(spark, quality):
    texts = [(prose if n % 2 else shouting)(-n, 150) for n in range(200)]
    rows = collect_by_id(quality.transform(make_documents(spark, enumerate(texts))))
    assert all(row.predicted == doc_id % 2 for doc_id, row in rows.items())
    mean_scores = [
        np.mean([rows[doc_id].score for doc_id in range(label, 200, 2)])
        for label in (0, 1)
    ]
    assert mean_scores == pytest.approx([0.1, 0.9], abs=0.05)


def test_compression_classifier_does_not_truncate_long_texts(spark, quality):
    texts = [prose(0, 3000) + shouting(0, 50_000), shouting(0, 3000) + prose(0, 50_000)]
    rows = collect_by_id(quality.transform(make_documents(spark, enumerate(texts))))
    assert [rows[0].predicted, rows[1].predicted] == [0, 1]


@pytest.mark.parametrize("name", ["toxicity", "quality"])
def test_scores_edge_case_rows_in_single_pass(spark, request, name):
    model = request.getfixturevalue(name)
    # Synthetic text that is deliberately invalid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        lit(None), unhex(lit("61FF62")).cast("string"), lit("s")
    )
    df = make_documents(spark, [*enumerate(EDGE_CASE_TEXTS)] * 2).union(invalid_utf8_df)
    scored_rows = model.transform(
        with_conflicting_columns(df, "score", "predicted")
    ).collect()
    assert len(scored_rows) == 2 * len(EDGE_CASE_TEXTS) + 1
    assert (
        len({(row.doc_id, row.score) for row in scored_rows})
        == len(EDGE_CASE_TEXTS) + 1
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert_conflicting_columns_preserved(scored_rows[0])
    assert model.transform(make_documents(spark, [])).count() == 0
    plan = get_physical_plan(model.transform(make_documents(spark, [(0, "a")])))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("fit", [fit_toxicity, fit_compression_classifier])
@pytest.mark.parametrize("only", [None, 0, 1])
def test_single_class_or_unlabelled_training_data_gives_constant_score(
    spark, fit, only
):
    texts = [prose(n, 20) for n in range(40)]
    model = fit(make_labelled_sample(spark, texts, [only] * 40))
    scored_rows = model.transform(
        make_documents(spark, enumerate(texts[:3] + ["new"]))
    ).collect()
    assert len({row.score for row in scored_rows}) == 1 and only in (
        None,
        scored_rows[0].predicted,
    )
