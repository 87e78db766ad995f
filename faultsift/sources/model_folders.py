"""Model persistence as a directory of Parquet tables with a `model.json` metadata file."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faultsift.sources import storage

_METADATA_FILE = "model.json"


def write_model(
    path: str, kind: str, settings: dict[str, Any], **tables: DataFrame
) -> None:
    """Atomically save a model to a new directory."""
    spark = next(iter(tables.values())).sparkSession
    with storage.publishing(spark, path) as staging_path:
        for name, df in tables.items():
            df.write.parquet(f"{staging_path}/{name}")
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        metadata = {"kind": kind, "settings": settings, "tables": schemas}
        storage.write_json(spark, f"{staging_path}/{_METADATA_FILE}", metadata)


def _read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    storage.require_present(spark, f"{path}/{_METADATA_FILE}", "saved model")
    return storage.read_json(spark, f"{path}/{_METADATA_FILE}")


def read_model_kind(spark: SparkSession, path: str) -> str:
    """Return the kind of the model saved at `path`."""
    return _read_metadata(spark, path)["kind"]


def read_model(
    spark: SparkSession, path: str, kind: str
) -> tuple[dict[str, Any], dict[str, DataFrame]]:
    """Return the settings and tables of a saved model of the given kind."""
    metadata = _read_metadata(spark, path)
    if metadata["kind"] != kind:
        raise ValueError(f"{path} holds a {metadata['kind']} model, not a {kind} model")
    tables = {
        name: spark.read.schema(StructType.fromJson(schema)).parquet(f"{path}/{name}")
        for name, schema in metadata["tables"].items()
    }
    return metadata["settings"], tables
