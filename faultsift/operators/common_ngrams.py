"""Exact counts of a corpus's most frequent n-grams, without building strings for all the rare ones.

Most n-grams in a large corpus occur once, so the first pass counts hashes. A hash is at least as
frequent as any n-gram that maps to it, so n-grams with a rare hash can be pruned and only the rest
are counted as strings (the PCY algorithm; Park, Chen and Yu, 1995).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc
from pyspark.sql.pandas.types import from_arrow_schema

from faultsift.operators import arrays
from faultsift.operators.ngram_counts import (
    COUNTS_SCHEMA,
    MAX_N,
    sum_counts,
    count_batch_ngrams,
)
from faultsift.operators.partitioning import (
    materialize,
    get_parallelism,
    release_materialized,
)
from faultsift.session import ship_package

_CHUNK_BYTES = 4 << 20
_HASHES_PER_BUCKET = 2_000_000

# With fewer tokens than this per requested n-gram, hash filtering costs more than it saves.
_MIN_TOKENS_PER_TOP_NGRAM = 8

# Keep more hashes than the requested number of n-grams, since a few are frequent only due to collisions.
_HASHES_PER_TOP_NGRAM = 1.05

# A filter has one bit per slot. If ties would set too many bits, all n-grams for that n are counted.
_FILTER_SLOTS = 1 << 25
_MAX_FILTER_HASHES = _FILTER_SLOTS // 8

# Binary columns hold numpy arrays.
_INT = pa.int32()
_LONG = pa.int64()
_BINARY = pa.binary()
_CHUNKS_SCHEMA = pa.schema(
    dict(size=_LONG, offsets=_BINARY, words=_BINARY, terms=pa.list_(pa.string()))
)
_HASHES_SCHEMA = pa.schema(dict(n=_INT, bucket=_INT, hashes=_BINARY, counts=_BINARY))
_COUNTS_SCHEMA = pa.schema(dict(n=_INT, occurrences=_LONG, size=_LONG, hashes=_BINARY))


class _FrequentHashFilter(NamedTuple):
    """Bitmap filter that accepts every hash occurring at least `floor` times, with some false positives."""

    floor: int
    bits: np.ndarray

    @classmethod
    def of(cls, min_count: int, hashes: np.ndarray) -> _FrequentHashFilter:
        bitmap = np.zeros(_FILTER_SLOTS, bool)
        bitmap[hashes % _FILTER_SLOTS] = True
        return cls(min_count, np.packbits(bitmap, bitorder="little"))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes.view(np.int64) & (_FILTER_SLOTS - 1)
        return (self.bits[slots >> 3] >> (slots & 7) & 1).astype(bool)


def _packed(token_lists: list[pa.Array]) -> pa.RecordBatch:
    offsets, tokens = arrays.unpack_lists(pa.concat_arrays(token_lists))
    encoded = tokens.dictionary_encode()
    terms = arrays.pack_lists(
        np.array([0, len(encoded.dictionary)]), encoded.dictionary
    )
    token_ids = encoded.indices.to_numpy()
    columns = [[len(token_ids)], [offsets.tobytes()], [token_ids.tobytes()], terms]
    return pa.record_batch(columns, schema=_CHUNKS_SCHEMA)


def _encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per corpus chunk, with its tokens dictionary-encoded."""
    buffer: list[pa.Array] = []
    for batch in batches:
        for token_slice in arrays.pieces(batch["tokens"]):
            buffer.append(token_slice)
            if sum(array.nbytes for array in buffer) >= _CHUNK_BYTES:
                yield _packed(buffer)
                buffer = []
    if buffer:
        yield _packed(buffer)
    arrays.release_memory()


def _decode_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.DictionaryArray]]:
    """Yield the document offsets and tokens of each chunk."""
    for batch in batches:
        for offsets, packed_ids, terms in zip(
            batch["offsets"], batch["words"], batch["terms"]
        ):
            token_ids = np.frombuffer(packed_ids.as_buffer(), np.int32)
            tokens = pa.DictionaryArray.from_arrays(token_ids, terms.values)
            yield np.frombuffer(offsets.as_buffer(), np.int64), tokens
    arrays.release_memory()


def _hash_ngrams(
    tokens: pa.DictionaryArray, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """For each n, yield the hash of the n-gram at every position, ignoring document boundaries."""
    terms = tokens.dictionary.to_numpy(zero_copy_only=False)
    hashes = token_hashes = pd.util.hash_array(terms, categorize=False)[
        tokens.indices.to_numpy()
    ]
    yield 1, hashes
    for n in range(2, max_n + 1):
        hashes = (hashes ^ hashes >> 29)[:-1] * np.uint64(
            0xBF58476D1CE4E5B9
        ) + token_hashes[n - 1 :]
        yield n, hashes


def _partition_hash_counts(
    max_n: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count hashes per chunk. The upper 32 bits select the bucket; only the lower 32 are shuffled."""
    for offsets, tokens in _decode_chunks(batches):
        remaining_tokens = offsets[1:].repeat(np.diff(offsets)) - np.arange(len(tokens))
        for n, hashes in _hash_ngrams(tokens, max_n):
            hashes, counts = np.unique(
                hashes[remaining_tokens[: len(hashes)] >= n], return_counts=True
            )
            bucket_ids = ((hashes >> 32) * buckets >> 32).view(np.int64)
            bucket_offsets = bucket_ids.searchsorted(np.arange(buckets + 1))
            packed = [
                arrays.pack_binary(bucket_offsets, v.astype(np.uint32))
                for v in (hashes, counts)
            ]
            keys = [np.full(buckets, n, np.int32), np.arange(buckets, dtype=np.int32)]
            yield pa.record_batch(keys + packed, schema=_HASHES_SCHEMA).filter(
                np.diff(bucket_offsets) > 0
            )


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Return a bucket's hashes that occur more than once, grouped into one row per occurrence count."""
    pairs = arrays.unpack_binary(bucket["hashes"], np.uint32).astype(np.uint64) << 32
    pairs |= arrays.unpack_binary(bucket["counts"], np.uint32)
    pairs.sort()
    hashes = (pairs >> 32).astype(np.uint32)
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    totals = np.add.reduceat(pairs.astype(np.uint32), starts, dtype=np.int64)
    hashes = hashes[starts[totals > 1]]
    totals = totals[totals > 1]
    occurrences, sizes = np.unique(totals, return_counts=True)
    packed = arrays.pack_binary(
        arrays.lengths_to_offsets(sizes), hashes[totals.argsort()]
    )
    n = pa.repeat(bucket["n"][0], len(sizes))
    return pa.table([n, occurrences, sizes, packed], schema=_COUNTS_SCHEMA)


def _find_sieves(
    pieces: DataFrame, size: int, max_n: int
) -> dict[int, _FrequentHashFilter]:
    """Build a frequent-hash filter for each n that has well over `size` repeated hashes."""
    token_count = pieces.agg(F.sum("size")).first()[0] or 0
    if token_count <= _MIN_TOKENS_PER_TOP_NGRAM * size:
        return {}
    buckets = max(
        math.ceil(token_count / _HASHES_PER_BUCKET),
        get_parallelism(pieces.sparkSession),
    )
    hash_counts_df = materialize(
        pieces.mapInArrow(
            partial(_partition_hash_counts, max_n, buckets),
            from_arrow_schema(_HASHES_SCHEMA),
        )
        .repartitionById(buckets, "bucket")
        .groupBy("bucket", "n")
        .applyInArrow(_aggregate_bucket_counts, from_arrow_schema(_COUNTS_SCHEMA))
    )
    # The distinct counts sum to at most the number of tokens, so each window partition is small.
    frequency_window = Window.partitionBy("n").orderBy(desc("occurrences"))
    min_counts_df = (
        hash_counts_df.groupBy("n", "occurrences")
        .agg(F.sum("size").alias("size"))
        .withColumn("passing", F.sum("size").over(frequency_window))
        .where(col("passing").between(_HASHES_PER_TOP_NGRAM * size, _MAX_FILTER_HASHES))
        .groupBy("n")
        .agg(F.max("occurrences"))
    )
    filters = {}
    for n, min_count in min_counts_df.collect():
        frequent_df = hash_counts_df.where(
            (col("n") == n) & (col("occurrences") >= min_count)
        )
        hashes = frequent_df.select("hashes").toArrow()["hashes"]
        filters[n] = _FrequentHashFilter.of(
            min_count, arrays.unpack_binary(hashes, np.uint32)
        )
    release_materialized(hash_counts_df)
    return filters


def _count_candidate_ngrams(
    max_n: int, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filters = shared.value
    for offsets, tokens in _decode_chunks(batches):
        hashes_by_n = _hash_ngrams(tokens, max(filters)) if filters else ()
        masks = {
            n: filters[n].passes(hashes) for n, hashes in hashes_by_n if n in filters
        }
        yield from count_batch_ngrams(
            max_n, np.zeros(len(offsets) - 1, np.int32), offsets, tokens, masks
        )


def count_top_ngrams(df: DataFrame, size: int, max_n: int = MAX_N) -> DataFrame:
    """Return materialized `count_ngrams` rows for at least the top `size` n-grams per n, including ties.

    The `tokens` column is read once. If collisions leave fewer than `size` n-grams at or above a
    filter's minimum count, they are recounted without that filter, so hashing never affects the result.
    """
    ship_package(df.sparkSession)
    chunks_df = materialize(
        df.select("tokens").mapInArrow(
            _encode_chunks, from_arrow_schema(_CHUNKS_SCHEMA)
        )
    )
    filters = _find_sieves(chunks_df, size, max_n)
    while True:
        count_fn = partial(
            _count_candidate_ngrams,
            max_n,
            df.sparkSession.sparkContext.broadcast(filters),
        )
        counts_df = chunks_df.mapInArrow(count_fn, from_arrow_schema(COUNTS_SCHEMA))
        counts_df = materialize(sum_counts(counts_df, "n", "term"))
        checks = [
            count_if((col("n") == n) & (col("occurrences") >= hash_filter.floor))
            >= size
            for n, hash_filter in filters.items()
        ]
        check_results = counts_df.agg(*checks).first() if checks else ()
        if all(check_results):
            release_materialized(chunks_df)
            return counts_df
        release_materialized(counts_df)
        filters = {
            n: filters[n] for n, has_enough in zip(filters, check_results) if has_enough
        }
