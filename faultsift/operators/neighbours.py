"""K-nearest-neighbour search over word vectors by cosine similarity, without a full cross join.

Each task compares a bounded tile of query words with a bounded tile of candidates and emits only
the top k per query. Exact search scans all tiles once, since word vectors have too many dimensions
for distance bounds to prune any. Approximate search clusters the vectors into cells and probes only
the cells closest to each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    arrow_udf,
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    exists,
    explode,
    lit,
    percentile,
    pmod,
    rint,
    sequence,
    size,
    sqrt,
    xxhash64,
    zip_with,
)

from faultsift.operators import arrays
from faultsift.operators.partitioning import materialize, get_parallelism, spread, top_k
from faultsift.session import ship_package
from faultsift.sources import tables

# Cosines are rounded to this many decimals for comparison. The tolerance covers the rounding error.
_DECIMALS = 9
_TOLERANCE = 1e-8

_MAX_CELLS = 4096
_KMEANS_ITERATIONS = 2
_TILE_ROWS = 4096
_MATMUL_BLOCK_ROWS = 512
_CALIBRATION_SAMPLE_SIZE = 500


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Drop zero vectors and L2-normalize the rest, returning (term, unit)."""
    vector = col("vector").cast("array<double>")
    norm = sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = zip_with(
        vector, array_repeat(norm, size(vector)), lambda x, divisor: x / divisor
    )
    return vectors.where(exists(vector, lambda x: x != 0)).select(
        "term", unit_vector.alias("unit")
    )


def _iter_cosine_blocks(
    queries: pa.Array, candidates: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the cosine similarities between two sets of unit vectors in blocks of rows."""
    matrix = arrays.unpack_matrix(queries)
    for start in range(0, len(matrix), _MATMUL_BLOCK_ROWS):
        block = slice(start, start + _MATMUL_BLOCK_ROWS)
        yield block, matrix[block] @ candidates.T


def _fit_centroids(normalized_df: DataFrame, num_cells: int) -> np.ndarray:
    """Fit centroids with a few iterations of spherical k-means. Their quality only affects speed."""
    seeds = normalized_df.orderBy(xxhash64("term")).limit(num_cells).toArrow()
    centroids = np.unique(arrays.unpack_matrix(seeds["unit"]), axis=0)

    def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        for batch in batches:
            matrix = arrays.unpack_matrix(batch["unit"])
            for block, cosines in _iter_cosine_blocks(batch["unit"], centroids):
                np.add.at(sums, cosines.argmax(axis=1), matrix[block])
        yield pa.record_batch({"place": np.arange(sums.size), "value": sums.ravel()})

    for _ in range(_KMEANS_ITERATIONS):
        partial_sums_df = normalized_df.select("unit").mapInArrow(
            sum_by_cell, "place bigint, value double"
        )
        totals = (
            partial_sums_df.groupBy("place").sum("value").toArrow().sort_by("place")
        )
        cell_sums = totals[1].to_numpy().reshape(centroids.shape)
        norms = np.linalg.norm(cell_sums, axis=1, keepdims=True)
        centroids = np.divide(cell_sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _top_k_per_row(cosines: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, column) indices of each row's top `k` cosines; ties go to the lower column."""
    # The k-th largest per-block maximum is a lower bound on the top k that prunes most cosines.
    block_starts = np.arange(0, cosines.shape[1], max(cosines.shape[1] // (4 * k), 1))
    block_maxima = np.sort(np.maximum.reduceat(cosines, block_starts, axis=1))
    thresholds = np.maximum(block_maxima[:, -min(k, len(block_starts))], -1.0)
    rows, columns = np.divmod(
        np.flatnonzero(cosines >= thresholds[:, None] - _TOLERANCE), cosines.shape[1]
    )
    order = np.lexsort((np.rint(cosines[rows, columns] * -(10**_DECIMALS)), rows))
    top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_indices], columns[top_indices]


def _search_tile(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return the top `k` candidates for each query, excluding self-matches."""
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    candidates = candidates.sort_by("neighbour")
    if len(queries) and len(candidates):
        self_idx = arrays.positions_in(
            queries["term"], candidates["neighbour"].combine_chunks()
        )
        for block, cosines in _iter_cosine_blocks(
            queries["unit"], arrays.unpack_matrix(candidates["member"])
        ):
            has_self_match = self_idx[block] >= 0
            cosines[has_self_match, self_idx[block][has_self_match]] = -np.inf
            query_idx, candidate_idx = _top_k_per_row(cosines, k)
            matches.append(
                (
                    query_idx + block.start,
                    candidate_idx,
                    cosines[query_idx, candidate_idx],
                )
            )
    query_idx, candidate_idx, cosine = map(np.concatenate, zip(*matches))
    return pa.table(
        [
            queries["term"].take(query_idx),
            candidates["neighbour"].take(candidate_idx),
            cosine,
        ],
        ["term", "neighbour", "cosine"],
    )


def _search_cells(queries_df: DataFrame, candidates_df: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` candidates in its `cells`, splitting large cells into tiles."""
    spark = queries_df.sparkSession
    queries_df, candidates_df = (
        df.withColumn("cell", explode("cells")) for df in (queries_df, candidates_df)
    )
    bands_df, shards_df = (
        df.groupBy("cell").agg(ceil(count("*") / _TILE_ROWS).alias(name))
        for df, name in ((queries_df, "bands"), (candidates_df, "shards"))
    )
    tiling = bands_df.join(shards_df, "cell").toArrow()
    num_partitions = max(
        get_parallelism(spark),
        int(tiling["bands"].to_numpy() @ tiling["shards"].to_numpy()) // 64,
    )

    def assign_tiles(df: DataFrame, hash_col: str, replicate_col: str) -> DataFrame:
        """Hash each row to one `hash_col` bucket and copy it to every `replicate_col` bucket."""
        return (
            df.join(broadcast(spark.createDataFrame(tiling)), "cell")
            .withColumn(hash_col, pmod(xxhash64(lit(hash_col), "term"), col(hash_col)))
            .withColumn(
                replicate_col, explode(sequence(lit(0), col(replicate_col) - 1))
            )
            .select(
                concat_ws(":", "cell", "bands", "shards").alias("tile"), "term", "unit"
            )
            .repartition(num_partitions, "tile")
        )

    candidate_tiles_df = assign_tiles(candidates_df, "shards", "bands").toDF(
        "place", "neighbour", "member"
    )
    matches_df = (
        assign_tiles(queries_df, "bands", "shards")
        .groupBy("tile")
        .cogroup(candidate_tiles_df.groupBy("place"))
        .applyInArrow(
            lambda left, right: _search_tile(k, left, right),
            "term string, neighbour string, cosine double",
        )
    )
    order = [rint(col("cosine") * -(10**_DECIMALS)), "neighbour"]
    return top_k(matches_df, ["term"], order, k).select(
        "term", "rank", "neighbour", "cosine"
    )


def _exact_search(queries_df: DataFrame, candidates_df: DataFrame, k: int) -> DataFrame:
    single_cell = array(lit(0))
    return _search_cells(
        queries_df.withColumn("cells", single_cell),
        candidates_df.withColumn("cells", single_cell),
        k,
    )


def _approximate_search(
    words: DataFrame, candidates_df: DataFrame, k: int, recall: float
) -> DataFrame:
    """Probe each word's closest cells, calibrating the probe count on a sample to reach `recall`."""
    num_cells = min(math.ceil(math.sqrt(candidates_df.count()) / 2), _MAX_CELLS)
    centroids = words.sparkSession.sparkContext.broadcast(
        _fit_centroids(candidates_df, num_cells)
    )

    def assign_cells(top_n: int) -> Column:
        def closest_cells(unit_vectors: pa.Array) -> pa.Array:
            ranked = [
                (-c).argsort(axis=1)[:, :top_n]
                for _, c in _iter_cosine_blocks(unit_vectors, centroids.value)
            ]
            return arrays.pack_matrix(np.concatenate(ranked))

        return arrow_udf(closest_cells, "array<bigint>")("unit")

    candidates_df = materialize(candidates_df.withColumn("cells", assign_cells(1)))
    sample_df = materialize(
        words.orderBy(xxhash64("unit")).limit(_CALIBRATION_SAMPLE_SIZE)
    )
    required_probes_df = (
        _exact_search(sample_df, candidates_df, k)
        .join(
            candidates_df.selectExpr("term AS neighbour", "cells[0] AS home"),
            "neighbour",
        )
        .join(sample_df.select("term", assign_cells(num_cells).alias("route")), "term")
        .agg(percentile(array_position("route", col("home")), recall))
    )
    num_probes = math.ceil(required_probes_df.first()[0] or num_cells)
    return _search_cells(
        materialize(words.withColumn("cells", assign_cells(num_probes))),
        candidates_df,
        k,
    )


def nearest_words(
    vectors: DataFrame, k: int = 10, recall: float | None = None
) -> DataFrame:
    """Return each term's `k` nearest other terms as (term, rank, neighbour, cosine).

    Args:
        vectors: A DataFrame of (term, vector). Zero vectors are ignored.
        k: The number of neighbours. Ties are broken by `neighbour` in ascending order.
        recall: The target recall for approximate search, or None for exact search. The number of
            cells to probe is first calibrated on a sample of a few hundred words.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    normalized_df = materialize(
        _normalize_vectors(spread(vectors.select("term", "vector")))
    )
    if normalized_df.isEmpty():
        return tables.from_rows(
            spark, [], "term string, rank int, neighbour string, cosine double"
        )
    # Among words with identical vectors, only the first k + 1 can appear as neighbours.
    candidates_df = materialize(
        top_k(normalized_df, ["unit"], ["term"], k + 1).drop("rank")
    )
    if recall is None:
        return _exact_search(normalized_df, candidates_df, k)
    neighbours_df = _approximate_search(normalized_df, candidates_df, k, recall)
    return neighbours_df.withColumn(
        "cosine", rint(col("cosine") * 10**_DECIMALS) / 10**_DECIMALS
    )
