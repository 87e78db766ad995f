"""Aggregations and lookups by integer key, shuffled as compressed packets instead of single rows.

A packet stores many entries in columnar form. Keys are partitioned by key modulo bucket count, and
each chunk sends a key only once, so frequent keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from faultsift.operators import arrays
from faultsift.operators.partitioning import materialize, get_parallelism

BUCKET_SCHEMA = "bucket long, packet binary"

_CHUNK_SCHEMA = f"chunk long, {BUCKET_SCHEMA}"
_KEYS_PER_BUCKET = 1_000_000
_HIGH_32_BITS_MASK = -1 << 32


def pack(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns into a packet.

    Compression works best when the values are small or the first column is sorted.
    """
    matrix = np.array(columns, "<i8")
    matrix[0, 1:] -= matrix[0, :-1] & _HIGH_32_BITS_MASK
    byte_planes = matrix.view(np.uint8).reshape(*matrix.shape, 8).transpose(0, 2, 1)
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packet: pa.BinaryScalar, width: int) -> np.ndarray:
    """Decompress a packet into a matrix with one row for each of its `width` columns."""
    byte_planes = np.frombuffer(zstandard.decompress(packet.as_py()), np.uint8).reshape(
        width, 8, -1
    )
    matrix = np.stack(list(byte_planes.transpose(1, 0, 2)), axis=2).view("<i8")[:, :, 0]
    matrix[0, 1:] += (matrix[0, :-1] & _HIGH_32_BITS_MASK).cumsum()
    return matrix


def unpack_all(packets: Iterable[pa.BinaryScalar], width: int) -> np.ndarray:
    """Decompress zero or more packets and concatenate their entries."""
    return np.hstack(
        [np.empty((width, 0), np.int64), *(unpack(packet, width) for packet in packets)]
    )


def choose_bucket_count(spark: SparkSession, n_keys: int) -> int:
    """Return a bucket count that keeps buckets small.

    The count is odd so that every bit of a key affects its bucket.
    """
    return max(n_keys // _KEYS_PER_BUCKET, 4 * get_parallelism(spark)) | 1


def argsort_by_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Return the indices that stably sort the keys by bucket."""
    return np.argsort(
        (keys % buckets).astype(np.min_scalar_type(buckets)), kind="stable"
    )


def partition_by_bucket(
    buckets: int, keys: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    """Partition the entries by key into one `BUCKET_SCHEMA` row per non-empty bucket."""
    entries = np.array([keys, *columns])[:, argsort_by_bucket(keys, buckets)]
    sizes = np.bincount(keys % buckets)
    bucket_ids = np.flatnonzero(sizes)
    offsets = arrays.lengths_to_offsets(sizes)
    packets = [
        pack(*entries[:, offsets[bucket] : offsets[bucket + 1]])
        for bucket in bucket_ids
    ]
    return pa.table({"bucket": bucket_ids, "packet": pa.array(packets, pa.binary())})


def _build_lookup_requests(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_id, packed_keys in zip(batch["chunk"], batch["wanted"]):
            requests = partition_by_bucket(buckets, *unpack(packed_keys, 1))
            yield from requests.add_column(
                0, "chunk", pa.repeat(chunk_id, len(requests))
            ).to_batches()


def _pack_lookup_results(values: np.ndarray, indices: np.ndarray) -> bytes:
    """Pack the number of `indices`, a mask of the matches (not -1), and the matched values."""
    is_match = indices >= 0
    return pack(
        np.concatenate([[len(indices)], is_match, *values[:, indices[is_match]]])
    )


def _unpack_lookup_results(packet: pa.BinaryScalar, width: int) -> np.ndarray:
    (payload,) = unpack(packet, 1)
    is_match, values = np.split(payload[1:], payload[:1])
    results = np.zeros((width, len(is_match)), np.int64)
    results[:, np.flatnonzero(is_match)] = values.reshape(width, -1)
    return results


def _resolve_lookup_requests(
    width: int, requests: pa.Table, entries: pa.Table
) -> pa.Table:
    """Replace each packet of keys with a packet of their values, preserving order."""
    if not len(requests):
        return requests
    lookup_table = unpack_all(entries["packet"], width + 1)
    keys = [unpack(packet, 1)[0] for packet in requests["packet"]]
    indices = arrays.positions_in(
        pa.array(np.concatenate(keys)), pa.array(lookup_table[0])
    )
    indices_by_chunk = np.split(
        indices, np.cumsum([len(chunk_keys) for chunk_keys in keys])[:-1]
    )
    packets = pa.array(
        [_pack_lookup_results(lookup_table[1:], idx) for idx in indices_by_chunk],
        pa.binary(),
    )
    return requests.drop_columns("packet").append_column("packet", packets)


@dataclass(frozen=True)
class PackedTable:
    """A lookup table of unique keys with `width` values each, held in `BUCKET_SCHEMA` rows."""

    rows: DataFrame
    buckets: int
    width: int

    @classmethod
    def of(cls, entries: DataFrame, buckets: int) -> PackedTable:
        """Pack a DataFrame of integer columns whose first column is the key."""
        columns = entries.columns

        def pack_bucket(bucket: pa.Table) -> pa.Table:
            return partition_by_bucket(
                buckets, *(bucket[name].to_numpy() for name in columns)
            )

        grouped = entries.withColumn("bucket", pmod(columns[0], lit(buckets))).groupBy(
            "bucket"
        )
        return cls(
            grouped.applyInArrow(pack_bucket, BUCKET_SCHEMA), buckets, len(columns) - 1
        )

    def stored(self) -> PackedTable:
        """Return a materialized copy of the table, so that it is computed only once."""
        return replace(self, rows=materialize(self.rows))

    def for_keys(self, n_keys: int) -> PackedTable:
        """Return the table, rebucketed if looking up `n_keys` keys needs more buckets."""
        buckets = choose_bucket_count(self.rows.sparkSession, n_keys)
        width = self.width
        if buckets <= self.buckets:
            return self

        def rebucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for packet in batch["packet"]:
                    yield from partition_by_bucket(
                        buckets, *unpack(packet, width + 1)
                    ).to_batches()

        return PackedTable(
            self.rows.mapInArrow(rebucket, BUCKET_SCHEMA), buckets, width
        )

    def look_up(
        self,
        chunks: DataFrame,
        func: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
        ordered: bool = False,
    ) -> DataFrame:
        """Look up each chunk's keys and apply `func` to the chunk and the resulting values.

        Args:
            chunks: Materialized rows, each with a unique `chunk` id and a packet of `wanted` keys.
            func: Takes a chunk's row and a matrix with one column of values per key. Missing keys
                get zeros.
            schema: The schema of the rows returned by `func`.
            ordered: Whether the keys are already in `argsort_by_bucket` order. If so, they are
                shuffled only once.
        """
        buckets, width = self.buckets, self.width

        def process_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
            unpacked = (
                _unpack_lookup_results(packet, width)
                for packet in responses.sort_by("bucket")["packet"]
            )
            values = np.hstack([np.empty((width, 0), np.int64), *unpacked])
            if not ordered:
                values[
                    :, argsort_by_bucket(*unpack(chunk["wanted"][0], 1), buckets)
                ] = values.copy()
            result = func(chunk, values)
            pa.default_memory_pool().release_unused()
            return result

        requests = chunks.select("chunk", "wanted").mapInArrow(
            partial(_build_lookup_requests, buckets), _CHUNK_SCHEMA
        )
        by_bucket = requests.groupBy("bucket").cogroup(self.rows.groupBy("bucket"))
        responses = by_bucket.applyInArrow(
            lambda keys, entries: _resolve_lookup_requests(width, keys, entries),
            _CHUNK_SCHEMA,
        )
        chunk_rows = chunks.drop("wanted") if ordered else chunks
        by_chunk = chunk_rows.groupBy("chunk").cogroup(responses.groupBy("chunk"))
        return by_chunk.applyInArrow(process_chunk, schema)
