"""Create a SparkSession and make this package importable on its executors."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from faultsift.sources import storage

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 4
_SHIP_LOCK = threading.Lock()
_SHIPPED_CONTEXTS: weakref.WeakSet = weakref.WeakSet()


def session_builder(app_name: str = "faultsift") -> SparkSession.Builder:
    """Return a builder with recommended settings. The library also works with any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to the executors via the shared directory, once per application.

    Skipped if the package was imported from an archive, as `--py-files` already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _SHIP_LOCK:
        if sc not in _SHIPPED_CONTEXTS and package_dir.is_dir():
            zip_path = f"{storage.new_scratch_path(spark, package_dir.name)}.zip"
            storage.write_bytes(spark, zip_path, _zip_package(package_dir))
            sc.addPyFile(storage.qualify_path(spark, zip_path))
            _SHIPPED_CONTEXTS.add(sc)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark workloads in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        return list(pool.map(inheritable_thread_target(spark)(func), items))
