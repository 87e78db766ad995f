"""Shared data and Spark config fixtures for the corpus tests."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from faultsift.llm.queries import SCHEMAS
from faultsift.operators.lookup import BROADCAST_ROWS_SETTING
from tests.llm.building import EDGE_CASE_TEXTS, prose


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Reduce the partition count: the tables are tiny, so extra tasks only add overhead."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", 3)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, configure):
    if request.param == "shuffle":
        configure(BROADCAST_ROWS_SETTING, 0)


@pytest.fixture(scope="session")
def odd_corpus(data_dir, tmp_path_factory) -> str:
    """Write the sf0.001 tables plus synthetic edge cases and duplicates; return the directory."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose("long", 30_000),
        *[prose("flood", 80)] * 100,
    ]
    pages = [*EDGE_CASE_TEXTS, *["é" * 500, "x" * 999] * 15]
    vectors = [
        None,
        [],
        [0.0] * 64,
        [None] * 64,
        [float("nan")] * 64,
        [float("inf")] * 64,
    ]
    edge_case_rows = {
        "documents": [
            {"doc_id": -n, "text": text, "source": [None, "", "Z", "é"][n % 4]}
            for n, text in enumerate(texts, start=1)
        ],
        "labels": [
            {"doc_id": -1, "quality": 1, "toxic": 1},
            {"doc_id": -2},
            {"doc_id": 10**9},
        ],
        "pages": [
            {"page_id": -n, "html": html} for n, html in enumerate(pages, start=1)
        ],
        "embeddings": [
            {"vec_id": -100 * n, "embedding": v} for n, v in enumerate(vectors, start=1)
        ],
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in SCHEMAS:
        table = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(edge_case_rows[name], table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
