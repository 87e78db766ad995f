import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from faultsift.llm.language_models import fit_matched_models
from faultsift.operators.lookup import BROADCAST_ROWS_SETTING
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    with_conflicting_columns,
)

SMOOTHING = 2.0


def words(text):
    return (text or "").encode().lower().split()


class BruteForceLanguageModel:
    """Reference bigram language model, computed directly from its formula."""

    def __init__(self, texts, vocabulary, size):
        self.tokens = [*vocabulary, "edge", "unknown"]
        self.bigrams = Counter(pair for text in texts for pair in self.pairs(text))
        self.counts = Counter(token for _, token in self.bigrams.elements())
        self.scale = size / self.counts.total()
        self.size = size

    def pairs(self, text):
        tokens = [word if word in self.tokens else "unknown" for word in words(text)]
        return pairwise(["edge", *tokens, "edge"])

    def chance(self, prev_token, token):
        discounted_counts = {
            t: max(self.bigrams[prev_token, t] - 1, 0) * self.scale for t in self.tokens
        }
        context_mass = self.counts[prev_token] * self.scale + SMOOTHING
        unigram_prob = (self.counts[token] * self.scale + 1) / (
            self.size + len(self.tokens)
        )
        return (
            discounted_counts[token]
            + (context_mass - sum(discounted_counts.values())) * unigram_prob
        ) / context_mass

    def loss(self, text):
        bigram_counts = Counter(self.pairs(text))
        return (
            -sum(n * math.log(self.chance(*pair)) for pair, n in bigram_counts.items())
            / bigram_counts.total()
        )


@pytest.mark.parametrize(
    ("common_share", "broadcast_words"),
    [(1e-9, 1000), (0.01, 1000), (1.0, 1000), (0.01, 4), (1.0, 0)],
    ids=["broadcast", "both", "joined", "some words joined", "all words joined"],
)
def test_losses_match_brute_force(spark, configure, common_share, broadcast_words):
    configure(BROADCAST_ROWS_SETTING, broadcast_words)
    rng = random.Random(4)
    target_texts = [
        " ".join(rng.choices("abcdE", k=rng.randint(0, 12))) for _ in range(30)
    ]
    other_texts = [
        " ".join(rng.choices("aexyz", k=rng.randint(5, 20))) for _ in range(60)
    ]
    corpora = [
        target_texts,
        [*target_texts, *other_texts, *EDGE_CASE_TEXTS, "rare rare"],
    ]
    counts = [
        Counter(word for text in texts for word in words(text)) for texts in corpora
    ]
    vocabulary = {word for word, n in (counts[0] + counts[1]).items() if n >= 2}
    reference_models = [
        BruteForceLanguageModel(
            texts, vocabulary, counts[0].total() + len(target_texts)
        )
        for texts in corpora
    ]
    assert sum(
        reference_models[1].chance(b"a", token) for token in reference_models[1].tokens
    ) == pytest.approx(1)

    models = fit_matched_models(
        *(
            with_conflicting_columns(make_documents(spark, enumerate(texts)), "target")
            for texts in corpora
        ),
        smoothing=SMOOTHING,
        common_share=common_share,
    )
    texts = dict(
        enumerate(
            [
                "b c d b",
                "x y z x",
                "never seen",
                "a x " * 100_000 + "b",
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    texts[None] = "a b"
    texts[-1] = "rare rare never a rare one"
    rows = collect_by_id(
        models.score(
            with_conflicting_columns(
                make_documents(spark, [*texts.items(), (0, texts[0])])
            )
        )
    )
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        target_loss, background_loss = (
            model.loss(texts[doc_id]) for model in reference_models
        )
        assert row[2:] == pytest.approx(
            (target_loss, background_loss, target_loss - background_loss), abs=1e-5
        )
        assert row.n_tokens == (len(words(texts[doc_id])) + 1) * (
            2 if doc_id == 0 else 1
        )
    assert rows[0].score < 0 < rows[1].score


def test_repeated_word_is_in_vocabulary_regardless_of_corpus_size(spark):
    filler = (0, "a " * 300_000)
    target_df = make_documents(spark, [filler, (1, "ours ours")])
    background_df = make_documents(spark, [filler, (1, "theirs theirs")])
    docs_df = make_documents(spark, enumerate(["ours", "theirs"]))
    rows = collect_by_id(fit_matched_models(target_df, background_df).score(docs_df))
    assert rows[0].score < 0 < rows[1].score


def test_empty_corpus_gives_uniform_models(spark):
    empty_df = make_documents(spark, [])
    docs_df = make_documents(spark, [(0, "a b a b")])
    assert fit_matched_models(empty_df, docs_df).score(docs_df).first()[
        2:
    ] == pytest.approx((math.log(4), math.log(4), 0))
    assert fit_matched_models(empty_df, empty_df).score(empty_df).count() == 0


def test_rare_word_lookup_avoids_explode_and_join(spark, configure, capsys):
    configure(BROADCAST_ROWS_SETTING, 0)
    docs_df = make_documents(spark, [(0, "a b c " * 1000), (1, "c b a")])
    fit_matched_models(docs_df, docs_df).score(docs_df).explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Generate" not in plan


def test_scores_are_unchanged_when_bucket_count_grows(spark, configure, monkeypatch):
    configure(BROADCAST_ROWS_SETTING, 0)
    target_df = make_documents(spark, [(0, "a b a b")])
    docs_df = make_documents(spark, [(0, "a b c d " * 100)])
    models = fit_matched_models(target_df, docs_df, common_share=1.0)
    expected = models.score(docs_df).collect()
    monkeypatch.setattr("faultsift.llm.packets._KEYS_PER_BUCKET", 1)
    assert models.rare_gains.for_keys(401).buckets > models.rare_gains.buckets
    assert models.score(docs_df).collect() == expected
