"""Exact and approximate corpus-wide n-gram counts, computed from a `tokens` column."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    log,
    posexplode_outer,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from faultsift.operators import arrays
from faultsift.session import ship_package
from faultsift.sources import tables

MAX_N = 3
MIN_DOC_FREQ = 10

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14

# Tokens are pre-aggregated in chunks of this many bytes before n-grams are returned to Spark.
_CHUNK_BYTES = 8 << 20

COUNTS_SCHEMA = pa.schema(
    {
        "class_index": pa.int32(),
        "n": pa.int32(),
        "term": pa.string(),
        "occurrences": pa.int64(),
        "doc_freq": pa.int64(),
    }
)


def count_batch_ngrams(
    max_n: int,
    class_indices: np.ndarray,
    offsets: np.ndarray,
    tokens: pa.DictionaryArray,
    start_masks: Mapping[int, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in a batch of documents, yielding one `COUNTS_SCHEMA` batch per n.

    N-grams are counted as integer IDs and decoded to strings only once. For an n in `start_masks`,
    only the n-grams that start at a token selected by its mask are counted.
    """
    classes, doc_counts = np.unique(class_indices, return_counts=True)
    columns = [
        classes,
        np.zeros_like(classes),
        pa.repeat("", len(classes)),
        doc_counts,
        doc_counts,
    ]
    yield pa.record_batch(columns, schema=COUNTS_SCHEMA)

    token_ids = tokens.indices.to_numpy()
    doc_ids = arrays.owners(offsets)
    starts = np.arange(len(tokens))
    ngram_ids = class_indices[doc_ids].astype(np.int64)
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= offsets[doc_ids[starts] + 1]
        starts = starts[in_bounds]
        ngram_ids, uniques = pd.factorize(
            ngram_ids[in_bounds] * len(tokens) + token_ids[starts + n - 1]
        )
        positions, selected_ids = starts, ngram_ids
        if n in start_masks:
            selected = np.flatnonzero(start_masks[n][starts])
            positions, (selected_ids, uniques) = starts[selected], pd.factorize(
                ngram_ids[selected]
            )
        example_starts = np.empty(len(uniques), np.int64)
        example_starts[selected_ids] = positions
        unique_ids_per_doc = pd.unique(
            selected_ids * len(class_indices) + doc_ids[positions]
        ) // len(class_indices)
        ngram_tokens = (
            tokens.dictionary.take(token_ids[example_starts + i]) for i in range(n)
        )
        columns = [
            class_indices[doc_ids[example_starts]],
            np.full(len(example_starts), n, np.int32),
            pc.binary_join_element_wise(*ngram_tokens, " "),
            np.bincount(selected_ids),
            np.bincount(unique_ids_per_doc),
        ]
        yield pa.record_batch(columns, schema=COUNTS_SCHEMA)


def _count_batches(
    max_n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.pieces(batch, _CHUNK_BYTES):
            offsets, tokens = arrays.unpack_lists(chunk["tokens"])
            class_indices = chunk["class_index"].to_numpy()
            yield from count_batch_ngrams(
                max_n, class_indices, offsets, tokens.dictionary_encode(), {}
            )


def sum_counts(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Group `COUNTS_SCHEMA` rows by `keys` and sum `occurrences` and `doc_freq`."""
    sums = (F.sum(name).alias(name) for name in ("occurrences", "doc_freq"))
    return counts_df.groupBy(*keys).agg(*sums)


def count_ngrams(
    df: DataFrame, max_n: int = MAX_N, class_index: Column | None = None
) -> DataFrame:
    """Count every n-gram as (n, term, occurrences, doc_freq), in one pass and one shuffle.

    The row with n = 0 holds the document count. If `class_index` is given, counts are computed per
    class. Each batch is pre-aggregated before the shuffle, so frequent words do not become hot keys
    and the data is never exploded to one row per occurrence.
    """
    ship_package(df.sparkSession)
    keys = ["n", "term"] if class_index is None else ["class_index", "n", "term"]
    class_col = lit(0) if class_index is None else class_index
    documents_df = df.select(class_col.alias("class_index"), "tokens")
    counts_df = documents_df.mapInArrow(
        partial(_count_batches, max_n), from_arrow_schema(COUNTS_SCHEMA)
    )
    return sum_counts(counts_df, *keys)


def get_document_count(counts_df: DataFrame) -> int:
    """Return the number of documents that `counts_df` was computed from."""
    return counts_df.where(col("n") == 0).agg(F.sum("doc_freq")).first()[0] or 0


def idf(doc_freq: Column, num_docs: int, min_doc_freq: int = MIN_DOC_FREQ) -> Column:
    """Return the smoothed inverse document frequency, or 0 for terms below `min_doc_freq`."""
    return when(
        doc_freq >= min_doc_freq, log((num_docs + 1) / (doc_freq + 1))
    ).otherwise(0.0)


def _explode_ngrams(df: DataFrame, max_n: int) -> DataFrame:
    """Return one (n, term) row per n-gram occurrence."""
    window_tokens = [get("tokens", col("start") + offset) for offset in range(max_n)]
    ngrams = [
        struct(lit(n).alias("n"), concat_ws(" ", *window_tokens[:n]).alias("term"))
        for n in range(1, max_n + 1)
    ]
    return (
        df.select("tokens", posexplode_outer("tokens").alias("start", "token"))
        .select((size("tokens") - col("start")).alias("room"), inline(array(*ngrams)))
        .where(col("n") <= col("room"))
    )


def estimate_distinct_ngrams(df: DataFrame, max_n: int = MAX_N) -> DataFrame:
    """Return the exact `occurrences` and a HyperLogLog estimate of `distinct_terms` for each n."""
    estimates_df = (
        _explode_ngrams(df, max_n)
        .groupBy("n")
        .agg(
            count("*").alias("occurrences"),
            hll_sketch_estimate(hll_sketch_agg(xxhash64("term"), _SKETCH_BITS)).alias(
                "distinct_terms"
            ),
        )
    )
    lengths_df = tables.from_rows(
        df.sparkSession, [(n,) for n in range(1, max_n + 1)], "n int"
    )
    return lengths_df.join(estimates_df, "n", "left").fillna(0)


def estimate_frequent_ngrams(
    df: DataFrame, min_share: float = 0.001, max_n: int = MAX_N
) -> DataFrame:
    """Estimate the most frequent n-grams as (n, term, occurrences, total) using mergeable sketches.

    With a threshold of `min_share` times the total for each n, every n-gram at or above the
    threshold is returned, none below half of it is, and the count error is less than a fifth of it.
    Only the sketches are shuffled.
    """
    # A sketch with m counters overestimates by at most 3.5 * total / m.
    num_counters = math.ceil(20 / min_share)
    num_candidates = math.ceil(2 / min_share)
    return (
        _explode_ngrams(df, max_n)
        .groupBy("n")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k(term, {num_candidates}, {num_counters})").alias("top"),
        )
        .select("n", inline("top").alias("term", "occurrences"), "total")
        .where(col("occurrences") >= 0.75 * min_share * col("total"))
    )
