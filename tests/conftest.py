"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from faultsift.session import session_builder
from faultsift.sources.tables import SCHEMAS

# Synthetic texts that are empty, corrupted or difficult to serialize.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "null",
    'a,"b"\\n\u2028\x00\x85 c ',
    "王𠮷 3gb 1.2.3.4台 硬盘\n硬盘 蓝屏 蓝屏 蓝屏",
    "the thereon THE modem  fan\u3000boot menu",
    "张",
]


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--standard-grid", action="store_true", help="tune on the full-length grid"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that sets Spark config values for one test; unset them on teardown."""
    changed_keys = []

    def set_conf(key: str, value: object) -> None:
        changed_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


def _make_edge_case_rows() -> dict[str, list[dict]]:
    labelled_rows = [
        {"text": text, "label": label}
        for text in EDGE_CASE_TEXTS
        for label in (None, "", "power")
    ]
    revisions = [
        {
            "report_id": -n,
            "revision": revision,
            "account_id": None if n == revision else -1,
            "received_at": datetime(2024, month, 28, 23, 59, 59, 999_999 - n * 100_000),
            "text": EDGE_CASE_TEXTS[(n + revision) % len(EDGE_CASE_TEXTS)],
        }
        for n in range(len(EDGE_CASE_TEXTS))
        for revision, month in ((1, 3), (2, 2), (3, 1 + n % 5))
    ]
    return {
        "tickets": [
            {"ticket_id": -n, "report_id": -(n % 2), **r}
            for n, r in enumerate(labelled_rows)
        ],
        "call_transcripts": [
            {"call_id": -n, **row} for n, row in enumerate(labelled_rows)
        ],
        "repair_notes": [
            {"note_id": -n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
        ]
        * 2,
        "documents": [
            {"doc_id": -n - 1, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "fault_reports": revisions + revisions[3:4] * 200,
    }


@pytest.fixture(scope="session")
def odd_desk(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the sf0.001 tables with edge-case rows appended and return their directory.

    `fault_reports` is skewed: duplicates of one report make up a third of the table.
    """
    output_dir = tmp_path_factory.mktemp("desk")
    edge_case_rows = _make_edge_case_rows()
    for name in SCHEMAS:
        table = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows.get(name, []), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
