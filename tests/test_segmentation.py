import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from faultsift.operators.lookup import BROADCAST_ROWS_SETTING
from faultsift.operators.preprocessing import Preprocessor
from faultsift.operators.segmentation import Segmenter
from faultsift.operators.sequences import Matches
from faultsift.operators.statistical_segmentation import (
    _select_min_cost_spans,
    learn_lexicon,
)
from tests import brute_force
from tests.building import collect_column, lexicon, make_text_df

EXPECTED_WORDS = {
    "固态硬盘的硬盘": "ssd 硬盘",
    "蓝屏": "The Blue screen",
    "卡，热": "slow",
    "Please pleased": "pleased",
    "今天我们北京电脑": "电脑",
    "3台电脑 2.5": "3台 电脑 2.5",
    "王小明的电脑": "电脑",
    "硬盘硬盘": "硬盘 硬盘",
    "硬盘固态硬": "硬盘 ",
    "!!!": "",
    "": "",
    None: "",
}


@pytest.fixture(params=["broadcast", "join"])
def either_way(request, configure):
    if request.param == "join":
        configure(BROADCAST_ROWS_SETTING, 0)


def test_preprocessor_returns_expected_words_and_tokens(spark, either_way):
    tags = {"北京": "ns", "今天": "t", "我们": "r", "电脑": "n", "台": "q"}
    preprocessor = Preprocessor(
        lexicon(
            spark,
            [(term, tag, 1) for term, tag in tags.items()],
            stop=["的", "please", ""],
            dictionary=["硬盘", "固态", "固态硬盘", "蓝屏"],
            synonym=[
                *["固态硬盘 ssd", "ssd disk", "蓝屏 crash", "蓝屏 The Blue screen"],
                *["卡 slow", "热 hot", "固态 ", "电脑"],
            ],
            whitelist=["卡"],
            surname=["王"],
            english=["THE"],
        )
    )
    words_df = preprocessor.with_words(make_text_df(spark, EXPECTED_WORDS))
    rows = sorted(preprocessor.with_tokens(words_df).collect())
    assert [row.words for row in rows] == list(EXPECTED_WORDS.values())
    assert rows[1].tokens == ["blue", "screen"]
    assert rows[-1].asDict() == {
        "id": len(EXPECTED_WORDS) - 1,
        "text": None,
        "words": "",
        "tokens": [],
    }


def test_random_texts_match_brute_force_segmenter(spark, either_way):
    rng = random.Random(3)

    def random_text(max_length: int) -> str:
        return "".join(
            rng.choices("甲乙丙王𠮷台aé12. \n👍", k=rng.randint(0, max_length))
        )

    user_terms = {random_text(4) for _ in range(60)} - set("王台12.甲乙丙") - {""}
    base_tags = {random_text(3): rng.choice(["n", "q", "m", "x"]) for _ in range(40)}
    base_tags = {term: tag for term, tag in base_tags.items() if len(term) > 1} | {
        "台": "q"
    }
    surnames = ["王", "𠮷", "a", "甲乙"]
    random_lexicon = lexicon(
        spark,
        [(term, tag, 1) for term, tag in base_tags.items()],
        dictionary=sorted(user_terms),
        surname=surnames,
    )
    texts = [random_text(14) for _ in range(3000)]
    segmented_df = Segmenter(random_lexicon.entries()).transform(
        make_text_df(spark, texts), col("text")
    )
    for text, terms in zip(texts, collect_column(segmented_df, "terms")):
        expected = brute_force.segment(text, user_terms, base_tags, surnames)
        assert [(term.term, term.tag) for term in terms] == expected, text
        assert all(text.startswith(term.term, term.start - 1) for term in terms)


def test_empty_lexicon_yields_atomic_tokens(spark, either_way):
    df = Preprocessor(lexicon(spark)).with_terms(
        make_text_df(spark, ["V1.2.3硬盘", ""])
    )
    assert [[term.term for term in terms] for terms in collect_column(df, "terms")] == [
        ["v", "1.2", ".", "3", "硬", "盘"],
        [],
    ]


def test_very_long_text_is_not_truncated(spark):
    preprocessor = Preprocessor(lexicon(spark, dictionary=["硬盘", "坏道"]))
    df = preprocessor.with_tokens(
        make_text_df(spark, ["硬盘" * 300_000 + "坏道", "坏道"]).coalesce(1)
    )
    assert collect_column(df, "tokens") == [["硬盘"] * 300_000 + ["坏道"], ["坏道"]]


def test_learned_lexicon_resolves_overlaps_and_discovers_words_ignoring_duplicate_texts(
    spark,
):
    frequencies = {
        "研究": 900,
        "研究生": 50,
        "生命": 800,
        "电脑": 500,
        "屏幕": 500,
        "说": 900,
    }
    base_entries = [(term, "n", count) for term, count in frequencies.items()]
    initial_lexicon = lexicon(spark, base_entries, surname="王", dictionary=["脑屏"])
    texts = ["研究生命", "电脑掉帧花斑屏幕", "王小明说", "王五说", None, "电脑屏幕"]
    texts += [
        text + suffix
        for text in ("电脑掉帧屏幕", "屏幕花斑电脑", "掉帧花斑", "王小明")
        for suffix in ".!?"
    ]
    df = make_text_df(spark, texts + ["魑魅魍魉", texts[1]] * 100)
    learned_lexicon = learn_lexicon(df, initial_lexicon)
    actual = collect_column(Preprocessor(learned_lexicon).with_terms(df), "terms")
    assert [[(term.term, term.tag) for term in terms] for terms in actual[:6]] == [
        [("研究", "n"), ("生命", "n")],
        [("电脑", "n"), ("掉帧", "nw"), ("花斑", "nw"), ("屏幕", "n")],
        [("王小明", "nr"), ("说", "n")],
        [("王五", "nr"), ("说", "n")],
        [],
        [("电", "x"), ("脑屏", "user"), ("幕", "x")],
    ]
    new_words_df = learned_lexicon.base.where("is_new").drop("is_new")
    assert set(new_words_df.collect()) == {
        ("掉帧", "nw", 7),
        ("花斑", "nw", 7),
        ("王小明", "nr", 4),
    }


def test_min_cost_spans_match_exhaustive_search():
    rng = np.random.default_rng(0)
    for count in list(range(9)) * 30:
        starts, savings = rng.integers(12, size=count), rng.integers(-2, 9, count)
        ends = starts + rng.integers(1, 4, count)

        def total_savings(span_indices):
            ordered = sorted(span_indices, key=starts.__getitem__)
            overlaps = any(ends[a] > starts[b] for a, b in pairwise(ordered))
            return -1 if overlaps else savings[ordered].sum()

        selected = _select_min_cost_spans(
            15, Matches(starts, ends, np.arange(count)), savings
        )
        subsets = (
            c for size in range(count + 1) for c in combinations(range(count), size)
        )
        assert total_savings(selected.entries) == max(map(total_savings, subsets))
