"""Parquet streaming sources, deduplication and micro-batch sinks.

Reports can arrive weeks late and must still be counted, so these streams use no watermark. State
is retained indefinitely. It holds keys and labels, never text, and is stored off-heap in RocksDB.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from faultsift.functions.draws import DEFAULT_SEED
from faultsift.session import ship_package
from faultsift.sources import storage, tables
from faultsift.sources.batch_table import BatchTable

# Defaults applied when a stream starts, unless the session overrides them.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = threading.Lock()

# Each task buffers up to this many of its most frequent rows until it ends, and emits the rest.
_MAX_BUFFERED_ROWS = 1000


def read_inbox_stream(
    spark: SparkSession, input_dir: str, table: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream the Parquet files under `input_dir` using the declared schema of `table`."""
    return (
        spark.readStream.schema(tables.SCHEMAS[table])
        .options(
            maxFilesPerTrigger=max_files_per_trigger,
            recursiveFileLookup=True,
            maxFileAge="36500d",
        )
        .parquet(input_dir)
    )


def _count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        columns = batch.schema.names
        new_rows = pa.table(batch).append_column("copies", pa.repeat(1, len(batch)))
        combined = pa.concat_tables([*buffered, new_rows], promote_options="default")
        counts = combined.group_by(columns, use_threads=False).aggregate(
            [("copies", "sum")]
        )
        counts = counts.rename_columns([*columns, "copies"]).sort_by(
            [("copies", "descending")]
        )
        buffered = [counts[:_MAX_BUFFERED_ROWS]]
        yield from counts[_MAX_BUFFERED_ROWS:].to_batches()
    for counts in buffered:
        yield from counts.to_batches()


def pre_aggregate_duplicates(stream: DataFrame) -> DataFrame:
    """Combine duplicate rows within each partition and record their count in `copies`.

    Streaming joins and deduplication shuffle every input row. Like partial aggregation for
    `groupBy`, this combines rows map-side so that heavy duplication does not skew one partition.
    """
    ship_package(stream.sparkSession)
    schema = StructType([*stream.schema, StructField("copies", LongType())])
    return stream.mapInArrow(_count_duplicates, schema.toNullable())


def deduplicate_stream(stream: DataFrame, *key_columns: str) -> DataFrame:
    """Deduplicate a stream by key, regardless of how often or how late duplicates arrive."""
    return (
        pre_aggregate_duplicates(stream)
        .drop("copies")
        .dropDuplicates(list(key_columns))
    )


@contextmanager
def _temporary_session_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a stream can copy them at startup."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass(frozen=True)
class StreamSchedule:
    """Checkpoint, trigger and state partitioning settings for a streaming query.

    Attributes:
        checkpoint: A directory on shared storage, dedicated to one stream and one output directory.
        every: A trigger interval such as `1 minute`, or None to process available data and stop.
        partitions: The number of state partitions, which is fixed at the first start. Defaults to
            the session's number of shuffle partitions.
    """

    checkpoint: str
    every: str | None = None
    partitions: int | None = None

    def start(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` with each micro-batch and its ID."""
        spark = stream.sparkSession
        settings = {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_SETTINGS.items()
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        with _STREAM_START_LOCK, _temporary_session_settings(spark, settings):
            return writer.start(checkpointLocation=self.checkpoint)

    def start_appending(
        self,
        stream: DataFrame,
        table: BatchTable,
        transform: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Start a query that appends each transformed micro-batch to `table` exactly once."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has(batch_id):
                # A replayed batch must still be consumed to keep the state store up to date.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.append(transform(batch_df), batch_id)

        return self.start(stream, write_batch)


class TableReplayer:
    """Replays a table's rows, unchanged, into a stream's input directory in random chunks.

    Use it to backfill a new stream with historical data or to test one on out-of-order updates.
    """

    def __init__(self, table: DataFrame, base_dir: str, n_chunks: int):
        self.inbox = f"{base_dir}/inbox"
        self._spark = table.sparkSession
        self._waiting = f"{base_dir}/waiting"
        chunk_id = floor(rand(DEFAULT_SEED) * n_chunks)
        table.withColumn("delivery", chunk_id).write.partitionBy("delivery").parquet(
            self._waiting
        )
        storage.make_folder(self._spark, self.inbox)

    def deliver(self, chunk_id: int) -> None:
        """Move the files of one chunk into the input directory. Chunk IDs start at 0."""
        source = f"{self._waiting}/delivery={chunk_id}"
        if storage.exists(self._spark, source):
            storage.move(self._spark, source, f"{self.inbox}/delivery-{chunk_id}")
