"""Helpers for building small test inputs."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from faultsift.operators.lexicon import Lexicon, WordListFiles
from faultsift.sources.tables import SCHEMAS, from_rows

FAULT_WORDS = {
    "storage": ["硬盘", "坏道", "ssd"],
    "display": ["屏幕", "闪屏", "lcd"],
    "power": ["电池", "鼓包", "psu"],
}


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by `id`."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.id)]


def make_token_df(
    spark: SparkSession, token_lists: Iterable[Sequence[str]]
) -> DataFrame:
    """Create a DataFrame with a sequential `id` and a `tokens` column."""
    return from_rows(spark, enumerate(token_lists), "id bigint, tokens array<string>")


def make_text_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with a sequential `id` and a `text` column."""
    return from_rows(spark, enumerate(texts), "id bigint, text string")


def lexicon(
    spark: SparkSession, base: Iterable[tuple] = (), **word_lists: Sequence[str]
) -> Lexicon:
    """Build a lexicon from word-list lines and (term, tag, frequency) base entries."""
    lines = [
        (name, line) for name, list_lines in word_lists.items() for line in list_lines
    ]
    return Lexicon(
        from_rows(
            spark,
            [(line_no, *line) for line_no, line in enumerate(lines)],
            SCHEMAS["lexicon_lines"],
        ),
        from_rows(spark, base, SCHEMAS["base_lexicon"]),
    )


def make_fault_texts(spark: SparkSession, count: int = 300) -> DataFrame:
    """Generate synthetic unsegmented texts whose words determine the label, plus edge-case rows."""
    rng = random.Random(1)
    rows = [(None, "power"), ("硬盘坏道", None), ("", "power")]
    for label in rng.choices(list(FAULT_WORDS), weights=[3, 2, 1.5], k=count):
        rows.append(("的".join(rng.choices(FAULT_WORDS[label], k=8)) + " 12:30", label))
    return from_rows(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "id int, text string, label string",
    )


def write_fault_word_files(directory: Path) -> WordListFiles:
    """Write the four word-list files for `make_fault_texts`."""
    contents = {
        "stop": "的\n",
        "dictionary": "\r\n".join(
            word for words in FAULT_WORDS.values() for word in words
        ),
        "synonym": "ssd 硬盘\n",
        "whitelist": "",
    }
    for name, content in contents.items():
        (directory / f"{name}.txt").write_bytes(content.encode())
    return WordListFiles(**{name: str(directory / f"{name}.txt") for name in contents})
