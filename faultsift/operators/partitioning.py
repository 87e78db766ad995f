"""Partitioning, checkpointing and skew-handling utilities that bound the data per task."""

from __future__ import annotations

import math
import weakref
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lag,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from faultsift.sources import storage

# Maximum number of rows to rank in a single task.
_ROWS_PER_RANKING = 2_000_000

# Maximum number of join keys to salt. Any other key has at most 1 / _MAX_SALTED_KEYS of the rows.
_MAX_SALTED_KEYS = 20_000
_ROWS_PER_SALT = 20_000

_MATERIALIZED: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def get_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, the number of tasks needed to use every core."""
    return spark.sparkContext.defaultParallelism


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    if df.isStreaming:
        raise ValueError(
            "A stream cannot be stored halfway; do this step inside foreachBatch"
        )
    storage.get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _MATERIALIZED.add(checkpointed_df)
    return checkpointed_df


def release_materialized(checkpointed_df: DataFrame) -> None:
    """Delete a checkpoint created by `materialize`. No query plan may read it afterwards."""
    _MATERIALIZED.remove(checkpointed_df)
    storage.drop_checkpoint(checkpointed_df)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
    rows_per_salt: int = _ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join, salting hot keys by a hash of `spread_by` to split them across tasks.

    Only the `table` rows with hot keys are replicated. The key column of `rows` is scanned twice.
    """
    salt_col = unique_column_name(rows, f"salt{unique_column_name(table, 'of')}")
    hot_keys_df = materialize(
        rows.groupBy(key)
        .agg(ceil(count("*") / rows_per_salt).alias(salt_col))
        .where(col(salt_col) > 1)
        .orderBy(desc(salt_col))
        .limit(_MAX_SALTED_KEYS)
    )
    num_salts = coalesce(salt_col, lit(1))
    rows, table = (df.join(broadcast(hot_keys_df), key, "left") for df in (rows, table))
    # Null keys never match, but an outer join still shuffles them, so salt them too.
    row_hash = xxhash64(spread_by)
    row_salt = when(col(key).isNull(), row_hash).otherwise(pmod(row_hash, num_salts))
    table = table.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
    return (
        rows.withColumn(salt_col, row_salt)
        .join(table, [key, salt_col], how)
        .drop(salt_col)
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    Input that already has enough files or partitions is returned unchanged, to avoid shuffling a
    large table.
    """
    parallelism = get_parallelism(df.sparkSession)
    if df.rdd.getNumPartitions() > parallelism or len(df.inputFiles()) >= parallelism:
        return df
    return df.repartition(parallelism)


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    group_size: int = 0,
) -> DataFrame:
    """Return the top `k` rows per group with a 1-based `rank`. `order` must be a total ordering.

    For `k` up to 1000, Spark limits each partition to `k` rows per group before the shuffle.
    For a larger `k`, pass the size of the largest group as `group_size`. Groups too large for one
    task are then reduced in rounds, by salting them into buckets and keeping the top `k` of each.
    """
    bucket_size = max(_ROWS_PER_RANKING, 4 * k)
    while group_size > bucket_size:
        num_buckets = math.ceil(group_size / bucket_size)
        bucket = pmod(xxhash64(lit(num_buckets), *df.columns), lit(num_buckets))
        bucket_rank = row_number().over(
            Window.partitionBy(*group_cols, bucket).orderBy(*order)
        )
        df = df.withColumn("rank", bucket_rank).where(col("rank") <= k).drop("rank")
        group_size = num_buckets * k
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def add_row_number_and_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    slices: int | None = None,
) -> DataFrame:
    """Add `place` (1-based row number per group) and `previous` (the prior row's `order` columns).

    Equivalent to `row_number` and `lag`, but scales to groups of any size. Rows are range
    partitioned evenly and numbered within each partition. One summary row per partition then
    carries a group's row count and last row over to the next partition. Range partitioning reads
    its input twice, so materialize `df` first if it is expensive to compute.
    """
    spark = df.sparkSession
    slices = slices or max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned_df = materialize(
        df.repartitionByRange(slices, *group_cols, *order).withColumn(
            "_slice", spark_partition_id()
        )
    ).withColumns({"_group": struct(lit(0), *group_cols), "_row": struct(*order)})

    local_window = Window.partitionBy("_slice", "_group").orderBy(*order)
    numbered_df = partitioned_df.withColumns(
        {
            "place": row_number().over(local_window),
            "previous": lag("_row").over(local_window),
        }
    )

    # Only a partition's last group can continue into a later partition, where it is the first group.
    group_stats_df = partitioned_df.groupBy("_slice", "_group").agg(
        count("*").alias("rows"), F.max("_row").alias("last")
    )
    stats = struct("_group", "rows", "last")
    boundaries_df = group_stats_df.groupBy("_slice").agg(
        array(F.min(stats), F.max(stats)).alias("edges")
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = boundaries_df.select("_slice", inline(array_distinct("edges"))).select(
        "_slice",
        "_group",
        F.sum("rows").over(preceding_window).alias("_rows_before"),
        F.max("last").over(preceding_window).alias("_row_before"),
    )

    # Safe to broadcast: at most two rows per partition, regardless of input size.
    return (
        numbered_df.join(broadcast(offsets_df), ["_slice", "_group"], "left")
        .withColumn("place", col("place") + coalesce("_rows_before", lit(0)))
        .withColumn("previous", coalesce("previous", "_row_before"))
        .select(*df.columns, "place", "previous")
    )
