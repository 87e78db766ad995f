"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from faultsift.sources.tables import from_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "É▁é x　𠮷 \x00\x85",
    "\n\nA b\r\n\n",
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "key _key __key _fields _numbers _slot id size line site pos col row digest a.b".split()


def prose(seed: object, count: int) -> str:
    """Generate a text of `count` random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(count)
    )


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return from_rows(spark, padded_rows, "doc_id bigint, text string, source string")


def labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, label) rows."""
    return from_rows(spark, rows, "doc_id bigint, label int")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that may collide with an operator's columns, each set to its own name."""
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_preserved(row: Sequence) -> None:
    assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def collect_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by `doc_id`."""
    return {row.doc_id: row for row in df.collect()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
