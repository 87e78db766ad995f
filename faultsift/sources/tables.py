"""Support desk table schemas, and helpers to read and write tables by catalog name or path."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultsift.sources import storage

SCHEMAS = {
    "fault_reports": """
        report_id bigint, revision int, account_id bigint, product string, sent_at timestamp_ntz,
        received_at timestamp_ntz, text string, device struct<firmware:string,age_months:int>,
        tags array<string>""",
    "tickets": """
        ticket_id bigint, report_id bigint, account_id bigint, product string,
        closed_at timestamp_ntz, text string, label string, repair_cost decimal(10,2)""",
    "call_transcripts": """
        call_id bigint, account_id bigint, product string, called_at timestamp_ntz, text string,
        label string""",
    "repair_notes": "note_id bigint, ticket_id bigint, text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "lexicon_lines": "line_no bigint, lexicon string, line string",
    "base_lexicon": "term string, tag string, frequency bigint",
    "word_vectors": "term string, vector array<float>",
    "model_terms": "feature_index bigint, n int, term string, idf double",
    "model_trees": """
        tree_id bigint, model string, round_no int, class_index int, label string, weight double,
        nodes array<struct<feature:bigint,threshold:double,below:int,above:int,score:double>>""",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a support desk table from `data_dir` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow, which unlike a list needs no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def _is_path(table: str) -> bool:
    return "/" in table


def read_table(spark: SparkSession, table: str | DataFrame) -> DataFrame:
    """Resolve a DataFrame, a Parquet path (any string containing a slash) or a catalog name."""
    if isinstance(table, DataFrame):
        return table
    return spark.read.parquet(table) if _is_path(table) else spark.table(table)


def write_table(df: DataFrame, table: str) -> DataFrame:
    """Write a new Parquet table to a path or catalog name, and read it back."""
    spark = df.sparkSession
    if not _is_path(table):
        df.write.format("parquet").saveAsTable(table)
        return spark.table(table)
    with storage.publishing(spark, table) as staging_path:
        df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(table)


def require_absent(spark: SparkSession, *tables: str) -> None:
    """Raise FileExistsError if any output table already exists."""
    storage.require_absent(spark, *filter(_is_path, tables))
    for table in tables:
        if not _is_path(table) and spark.catalog.tableExists(table):
            raise FileExistsError(f"Output table already exists: {table}")


def require_columns(df: DataFrame, *required_columns: str) -> None:
    """Raise ValueError if a required column is missing, before any Spark job starts."""
    existing_columns = {column.lower() for column in df.columns}
    missing_columns = [
        name for name in required_columns if name.lower() not in existing_columns
    ]
    if missing_columns:
        raise ValueError(
            f"The table has no column {', '.join(missing_columns)}; it has {', '.join(df.columns)}"
        )
