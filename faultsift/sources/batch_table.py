"""An append-only Parquet table with atomic batch commits, for rerunnable loads and streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from faultsift.sources import storage, tables

_SHELF = "shelf-"
_BATCH = "batch="
_SNAPSHOT = "snapshot="
_BATCHES_PER_SHELF = 1000


class BatchTable:
    """A table stored as one atomically committed subdirectory per batch.

    Each batch writes only its own rows, so its cost does not grow with the table. With a `merge`
    function, batches are merged on read and periodically compacted into a snapshot, from which
    later reads start. Batches are grouped into `shelf-*` directories of 1,000, so reads can skip
    listing older directories that a snapshot covers. Concurrent writers are not supported.

    Args:
        spark: The Spark session.
        path: The table's root directory. It does not need to exist yet.
        schema: The table schema as a DDL string.
        merge: Merges rows from multiple batches, or a snapshot and batches, into one row per key.
        snapshot_every: The number of batches between snapshots.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        snapshot_every: int = 16,
    ):
        self._spark = spark
        self._folder = path
        self._schema = schema
        self._merge = merge
        self._snapshot_every = snapshot_every

    def _numbers(self, directory: str, prefix: str) -> list[int]:
        names = (
            n
            for n in storage.list_names(self._spark, directory)
            if n.startswith(prefix)
        )
        return sorted((int(name.removeprefix(prefix)) for name in names), reverse=True)

    def _newest_first(self, prefix: str) -> Iterator[int]:
        for group_id in self._numbers(self._folder, _SHELF):
            yield from self._numbers(f"{self._folder}/{_SHELF}{group_id}", prefix)

    def _path(self, prefix: str, batch_id: int) -> str:
        return f"{self._folder}/{_SHELF}{batch_id // _BATCHES_PER_SHELF}/{prefix}{batch_id}"

    def _live_paths(self) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and of the batches after it."""
        snapshot_id = next(self._newest_first(_SNAPSHOT), -1)
        batch_ids = takewhile(
            lambda batch_id: batch_id > snapshot_id, self._newest_first(_BATCH)
        )
        snapshot_paths = (
            [self._path(_SNAPSHOT, snapshot_id)] if snapshot_id >= 0 else []
        )
        return snapshot_paths, [self._path(_BATCH, batch_id) for batch_id in batch_ids]

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return storage.exists(self._spark, self._path(_BATCH, batch_id))

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch. `batch_id` must exceed all earlier IDs and defaults to the next one."""
        if batch_id is None:
            batch_id = next(self._newest_first(_BATCH), -1) + 1
        tables.write_table(df, self._path(_BATCH, batch_id))
        if self._merge and len(self._live_paths()[1]) >= self._snapshot_every:
            tables.write_table(self.read(), self._path(_SNAPSHOT, batch_id))

    def read_unmerged(self) -> DataFrame:
        """Read the stored rows without merging, so a key may have multiple rows."""
        snapshot_paths, batch_paths = self._live_paths()
        if not snapshot_paths + batch_paths:
            return tables.from_rows(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *snapshot_paths, *batch_paths
        )

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        df = self.read_unmerged()
        return self._merge(df) if self._merge else df

    def read_stream(self) -> DataFrame:
        """Stream the rows of each batch as it is committed."""
        batch_glob = f"{self._folder}/{_SHELF}*/{_BATCH}*"
        return self._spark.readStream.schema(self._schema).parquet(batch_glob)
