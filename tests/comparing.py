"""Run SQL in DuckDB and compare results, ignoring row order and floating-point error."""

from __future__ import annotations

import math
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa

from faultsift.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a SQL statement against the help desk Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _non_float_sort_key(row: dict[str, Any]) -> str:
    def is_float(value: Any) -> bool:
        return isinstance(
            value[0] if isinstance(value, list) and value else value, float
        )

    return repr([value for value in row.values() if not is_float(value)])


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and the same multiset of rows."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    pairs = zip(
        *(
            sorted(table.to_pylist(), key=_non_float_sort_key)
            for table in (actual, expected)
        )
    )
    for actual_row, expected_row in pairs:
        assert _values_match(list(actual_row.values()), list(expected_row.values())), (
            actual_row,
            expected_row,
        )
