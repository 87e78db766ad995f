import random
import re
import time

from pyspark.sql.functions import col

from faultsift.functions.cleaning import clean_text
from faultsift.functions.tokens import ngrams, plain_tokens, split_words
from faultsift.operators.text_audits import cleaning_rule_hits
from faultsift.queries.desk_sql import PLAIN_CLEANING_RULES
from tests.building import collect_column, make_text_df, make_token_df

# All URLs and email addresses are synthetic.
CASES = {
    "Disk FAIL": "disk fail",
    "at 12:30 ok": "at  ok",
    "at 12:30:45 ok": "at 45 ok",
    "09:00-18:00": "",
    "error:disk full": " full",
    "note: 12：30": "note: 12：30",
    "2017年9月14日重启3次": "重启",
    "3个月": "3个月",
    "ab3天cd": "abcd",
    "https://example.com/p?x=1&y=2": "&y=2",
    "http://example.com:8080/x": "",
    "www.example.com": "www.example.com",
    "A.b+c@mail.example.com": "",
    "a@b.example+c@d.example": "+",
    "bob@localhost": "bob@localhost",
    "mailto:bob@example.com": "@example.com",
    "[x]": "[x]",
    None: "",
}


def apply(spark, column_fn, texts):
    return collect_column(
        make_text_df(spark, texts).withColumn("out", column_fn(col("text"))), "out"
    )


def test_clean_text_matches_expected_output(spark):
    assert apply(spark, clean_text, CASES) == list(CASES.values())


def test_null_is_replaced_with_null_text(spark):
    assert apply(spark, lambda text: clean_text(text, null_text="null"), [None]) == [
        "null"
    ]


def test_non_string_input_is_cast_to_string(spark):
    assert spark.range(42, 43).select(clean_text(col("id"))).first()[0] == "42"


def test_linear_time_patterns_match_reference_patterns(spark):
    rng = random.Random(7)
    fragments = [*"ab1_-+.@:— 年/", "a", "a.b", "@a.b", "http://", "𠮷"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 16))) for _ in range(30_000)
    ]
    expected = texts
    for pattern in PLAIN_CLEANING_RULES.values():
        expected = [re.sub(pattern, "", text) for text in expected]
    assert apply(spark, clean_text, texts) == expected


def test_long_repetitive_input_is_cleaned_in_linear_time(spark):
    texts = ["0f" * 100_000, "7" * 200_000, "a." * 100_000, "x@" + "a-" * 100_000]
    start_time = time.monotonic()
    assert apply(spark, clean_text, texts) == texts
    assert time.monotonic() - start_time < 30


def test_rule_hits_are_zero_for_empty_table(spark):
    hits = cleaning_rule_hits(make_text_df(spark, [])).collect()
    assert [tuple(row) for row in hits] == [
        (rule, 0, 0, 0, 0) for rule in PLAIN_CLEANING_RULES
    ]


def test_plain_tokens(spark):
    assert apply(spark, plain_tokens, ["V1.2.3 Disk-OK 16GB", "Café硬盘ü", None]) == [
        ["1.2", "disk", "ok", "16", "gb"],
        ["café"],
        [],
    ]


def test_split_words_splits_only_on_ascii_whitespace(spark):
    assert apply(spark, split_words, [" A\x0bb\u3000c,\r\nd ", "", None]) == [
        ["a", "b\u3000c,", "d"],
        [],
        [],
    ]


def test_ngrams(spark):
    df = make_token_df(spark, [["b", "a", "a"], ["a", "c"], ["z"], []])
    df = df.withColumns({f"n{n}": ngrams(col("tokens"), n) for n in (2, 3)})
    assert collect_column(df, "n2") == [["b a", "a a"], ["a c"], [], []]
    assert collect_column(df, "n3") == [["b a a"], [], [], []]
