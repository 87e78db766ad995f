"""Approximate nearest neighbour search using shifted space-filling curves.

Nearby vectors tend to be close on a Hilbert curve, and a pair separated on one curve is likely to
be close on another with a different projection and shift (Liao et al., "High Dimensional Similarity
Search with Space Filling Curves", 2001). The keys of all curves are range-partitioned and assigned
row numbers. Each query is compared with the points in a window around it on each curve, and the top
candidates from all windows are merged and ranked by exact distance.

The required window size depends on the data, so it is calibrated: a sample of queries is answered
by brute force, and the smallest window that reaches the target recall is used. Clustered vectors
need small windows; unstructured vectors need windows that grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    explode_outer,
    floor,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    zip_with,
)

from faultsift.functions.draws import DEFAULT_SEED, uniform
from faultsift.llm.frames import look_up
from faultsift.llm.hilbert import CurveProjections
from faultsift.operators import arrays
from faultsift.operators.partitioning import materialize, add_row_number_and_lag, top_k
from faultsift.session import ship_package

# Number of points per curve block. A task keeps one block in memory at a time.
_BLOCK_SIZE = 1024
_NEIGHBOURS_SCHEMA = "query long, point long, score double"


def _to_vector_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return arrays.unpack_matrix(batch["vector"]).astype(np.float64)


def _find_top_k(
    queries: pa.Table | pa.RecordBatch,
    points: pa.Table,
    k: int,
    window: int | None = None,
) -> pa.RecordBatch:
    """Return each query's `k` nearest points, optionally within `window` curve positions."""
    query_vectors = _to_vector_matrix(queries)
    point_vectors = _to_vector_matrix(points)
    sq_norm_sums = (query_vectors**2).sum(axis=1)[:, None] + (point_vectors**2).sum(
        axis=1
    )
    approx_sq_dist = sq_norm_sums - 2 * query_vectors @ point_vectors.T
    if window is not None:
        position_diffs = (
            queries["place"].to_numpy()[:, None] - points["place"].to_numpy()
        )
        approx_sq_dist[np.abs(position_diffs) > window] = np.inf

    # The dot-product form loses precision, so use it only to select candidates, then compute
    # exact distances from the vector differences.
    tolerance = 1e-12 * sq_norm_sums
    kth = min(k, len(points)) - 1
    cutoffs = np.partition(approx_sq_dist + tolerance, kth, axis=1)[:, kth : kth + 1]
    rows, columns = np.nonzero(
        (approx_sq_dist - tolerance <= cutoffs) & np.isfinite(approx_sq_dist)
    )
    scores = np.empty(len(rows))
    for start in range(0, len(rows), _BLOCK_SIZE):
        block = slice(start, start + _BLOCK_SIZE)
        scores[block] = np.linalg.norm(
            query_vectors[rows[block]] - point_vectors[columns[block]], axis=1
        )
    point_ids = points["point"].to_numpy()[columns]
    order = np.lexsort((point_ids, scores, rows))
    top_idx = order[np.arange(len(rows)) - rows.searchsorted(rows) < k]
    query_ids = queries["point"].to_numpy()[rows[top_idx]]
    return pa.record_batch(
        {"query": query_ids, "point": point_ids[top_idx], "score": scores[top_idx]}
    )


def _scan_blocks(
    k: int, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer each block's points and search them for its queries, which must sort after them."""
    point_batches, current_block = [], None
    for batch in filter(len, batches):
        keys = np.column_stack(
            [batch[name].to_numpy() for name in ("curve", "block", "asks")]
        )
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1),
            len(batch),
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            *block_key, is_query = keys[start].tolist()
            if block_key != current_block:
                point_batches, current_block = [], block_key
            if not is_query:
                point_batches.append(batch[start:stop])
                continue
            for offset in range(start, stop, _BLOCK_SIZE):
                queries = batch[offset : min(offset + _BLOCK_SIZE, stop)]
                yield _find_top_k(
                    queries, pa.Table.from_batches(point_batches), k, window
                )


def _usable(df: DataFrame) -> DataFrame:
    """Filter to finite, non-zero vectors of the most common dimension and deduplicate by id."""
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    df = df.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    length_counts = df.groupBy(size("vector").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    return (
        df.where(size("vector") == (most_common["length"] if most_common else 0))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"), bool_or("asked").alias("asked"))
    )


def _deduplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Return one `point` per distinct vector with its `k` smallest `ids`.

    Ties go to the smaller id, so the remaining ids can never rank in the top `k`.
    """
    smallest_ids_df = top_k(df, ["vector", "asked"], ["id"], k)
    return smallest_ids_df.groupBy("vector").agg(
        F.min("id").alias("point"),
        F.slice(sort_array(collect_list("id")), 1, k).alias("ids"),
        bool_or("asked").alias("asked"),
    )


def _sample_points(points: DataFrame, sample_size: int, seed: int) -> pa.Table:
    sort_key = uniform(col("point"), "curve sample", seed)
    return (
        points.select("point", "vector")
        .orderBy(sort_key)
        .limit(sample_size)
        .toArrow()
        .sort_by("point")
    )


def _with_curve_positions(points: DataFrame, curves: CurveProjections) -> DataFrame:
    """Add a `places` column with each point's zero-based position on each curve."""
    n_curves = len(curves.shifts)

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for sub_batch in arrays.pieces(batch):
                curve_keys = curves.keys(_to_vector_matrix(sub_batch))
                offsets = np.arange(len(curve_keys) + 1) * curve_keys.shape[1]
                yield pa.record_batch(
                    {
                        "point": sub_batch["point"].to_numpy().repeat(n_curves),
                        "curve": np.tile(
                            np.arange(n_curves, dtype=np.int32), len(sub_batch)
                        ),
                        "key": arrays.pack_binary(offsets, curve_keys),
                    }
                )

    keyed_df = points.select("point", "vector").mapInArrow(
        compute_keys, "point long, curve int, key binary"
    )
    numbered_df = add_row_number_and_lag(keyed_df, ["curve"], ["key", "point"])
    curve_position = struct("curve", (col("place") - 1).alias("place"))
    positions = sort_array(collect_list(curve_position))["place"].alias("places")
    return points.join(numbered_df.groupBy("point").agg(positions), "point")


def _calibrate_window(index: DataFrame, probes: pa.Table, k: int, recall: float) -> int:
    """Return the smallest window, at least `k`, that reaches `recall` on the probe queries."""
    broadcast_probes = index.sparkSession.sparkContext.broadcast(probes)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield _find_top_k(broadcast_probes.value, pa.table(batch), k)

    candidates = index.select("point", "vector").mapInArrow(
        brute_force_search, _NEIGHBOURS_SCHEMA
    )
    ground_truth = top_k(candidates, ["query"], ["score", "point"], k).where(
        col("query") != col("point")
    )
    # Both broadcasts have at most k rows per probe.
    neighbours = index.select("point", "places").join(
        broadcast(materialize(ground_truth)), "point"
    )
    pairs = (
        index.select("point", "places")
        .toDF("query", "own")
        .join(broadcast(neighbours), "query")
    )
    min_gap = array_min(
        zip_with(
            "own", "places", lambda query_pos, point_pos: F.abs(query_pos - point_pos)
        )
    )
    gaps = [row[0] for row in pairs.select(min_gap).collect()]
    broadcast_probes.unpersist()
    return max(k, int(np.quantile(gaps or [0], recall, method="higher")))


def _search_windows(index: DataFrame, k: int, window: int) -> DataFrame:
    """Return each query point's `k` nearest points within its windows, including itself."""
    curve_positions = posexplode("places").alias("curve", "place")
    positions_df = index.select("point", "vector", "asked", curve_positions)
    max_position = index.count() - 1

    def block_id_at(offset: int) -> Column:
        position = least(greatest(col("place") + offset, lit(0)), lit(max_position))
        return floor(position / _BLOCK_SIZE)

    points = positions_df.withColumns({"block": block_id_at(0), "asks": lit(0)})
    window_blocks = explode_outer(sequence(block_id_at(-window), block_id_at(window)))
    queries = (
        positions_df.where("asked")
        .withColumn("block", window_blocks)
        .withColumn("asks", lit(1))
    )
    candidates = (
        points.unionByName(queries)
        .repartition("curve", "block")
        .sortWithinPartitions("curve", "block", "asks")
        .mapInArrow(partial(_scan_blocks, k, window), _NEIGHBOURS_SCHEMA)
    )
    unique_candidates = candidates.groupBy("query", "point").agg(
        F.min("score").alias("score")
    )
    return top_k(unique_candidates, ["query"], ["score", "point"], k).drop("rank")


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    k: int = 10,
    curves: int = 32,
    recall: float = 0.97,
    window: int | None = None,
    sample_rows: int = 4096,
    probes: int = 256,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find the `k` nearest other rows, by Euclidean distance, for each row matching `is_query`.

    Returns `query_id`, a 1-based `rank`, the neighbour's id and `score`, the distance in double
    precision. Ids are integers, and ties go to the smaller id. Rows are excluded if their id is
    null, or if their vector is null, zero, non-finite, contains a null or does not have the most
    common dimension. Rows are deduplicated by id, keeping the smallest vector. Identical vectors
    are indexed and queried only once.

    Args:
        curves: Number of curves. More curves allow smaller windows, but each one shuffles another
            copy of the vectors.
        recall: Target fraction of the probes' true neighbours that the windows must contain.
        window: Number of positions to search on either side of a query. By default it is
            calibrated to reach `recall`.
        sample_rows: Maximum number of vectors used to fit the grids. All vectors are indexed.
        probes: Maximum number of queries answered by brute force to calibrate the window.
    """
    if min(k, curves, sample_rows, probes) < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k, curves, sample_rows and probes must be positive, and recall in (0, 1]"
        )
    spark = vectors.sparkSession
    ship_package(spark)
    df = vectors.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).alias("vector"),
        coalesce(is_query, lit(False)).alias("asked"),
    )
    df = materialize(_usable(df))
    n_queries = df.where("asked").count()
    if not n_queries:
        empty_df = spark.range(0).select("id", lit(1), "id", lit(0.0))
        return empty_df.toDF("query_id", "rank", id_column, "score")

    # Search for k + 1 neighbours because each query also matches itself.
    points = materialize(_deduplicate_vectors(df, k + 1))
    grids = CurveProjections.fit(
        _to_vector_matrix(_sample_points(points, sample_rows, seed)), curves, seed
    )
    index = materialize(_with_curve_positions(points, grids))
    queries = index.where("asked")
    window = window or _calibrate_window(
        index, _sample_points(queries, probes, seed), k + 1, recall
    )
    matches = materialize(_search_windows(index, k + 1, window))

    matches = look_up(
        matches,
        index.select("point", "ids"),
        "point",
        spread_by="query",
        size=df.count(),
    )
    scored_id = struct("score", "id")
    neighbours = matches.withColumn("id", explode("ids")).groupBy(
        col("query").alias("point")
    )
    neighbours = neighbours.agg(
        F.slice(sort_array(collect_list(scored_id)), 1, k + 1).alias("near")
    )
    neighbours = queries.select("point", "vector").join(neighbours, "point")
    estimated_size = n_queries * (k + len(grids.projections))
    result_df = look_up(
        df.where("asked"), neighbours, "vector", spread_by="id", size=estimated_size
    )
    excluding_self = F.slice(
        F.filter("near", lambda neighbour: neighbour["id"] != col("id")), 1, k
    )
    return result_df.select("id", posexplode(excluding_self)).select(
        col("id").alias("query_id"),
        (col("pos") + 1).alias("rank"),
        col("col.id").alias(id_column),
        "col.score",
    )
