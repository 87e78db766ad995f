"""File operations on any Hadoop-compatible file system. Existing files are never overwritten."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop file system and path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and set the checkpoint directory if unset.

    On a cluster, configure it with `spark.checkpoint.dir`. Only a local session, whose executor
    shares the driver's disk, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="faultsift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if `path` is not on the local file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise FileExistsError if any output path exists, so that long jobs fail fast."""
    existing_paths = [path for path in paths if exists(spark, path)]
    if existing_paths:
        raise FileExistsError(
            f"Output path already exists: {', '.join(existing_paths)}"
        )


def require_present(spark: SparkSession, path: str, description: str) -> None:
    """Raise FileNotFoundError, with `description` in the message, if `path` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {description} at {path}")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not exist."""
    require_absent(spark, target)
    file_system, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


def drop_checkpoint(checkpointed_df: DataFrame) -> None:
    """Delete the files of a DataFrame returned directly by `checkpoint` in this application."""
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    file_system, hadoop_path = _resolve_hadoop_path(
        checkpointed_df.sparkSession, checkpoint_path
    )
    file_system.delete(hadoop_path, True)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path next to `path`, and rename it to `path` on success.

    This ensures that any existing output is complete. An interrupted run leaves only the hidden
    staging path, which readers ignore and which does not block a rerun.
    """
    require_absent(spark, path)
    parent, separator, _ = path.rstrip("/").rpartition("/")
    staging_path = f"{parent}{separator}_draft-{uuid.uuid4().hex}"
    yield staging_path
    move(spark, staging_path, path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, which must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small binary file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    return read_bytes(spark, path).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small UTF-8 file."""
    with publishing(spark, path) as staging_path:
        write_bytes(spark, staging_path, text.encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically write a small JSON file."""
    write_text(spark, path, json.dumps(content, indent=2, ensure_ascii=False) + "\n")
