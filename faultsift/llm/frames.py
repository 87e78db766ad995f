"""DataFrame helpers for collision-free temporary columns and skew-tolerant lookup joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, struct, transform, xxhash64

from faultsift.operators.lookup import get_broadcast_limit
from faultsift.operators.partitioning import salted_join, unique_column_name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `body` references it, even inside lambdas."""
    return transform(array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same name."""
    temp_name = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_name, struct_col)
    new_columns = {
        field: col(temp_name)[field]
        for field in struct_df.schema[temp_name].dataType.names
    }
    return struct_df.withColumns(new_columns).drop(temp_name)


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Column | str | None = None,
    size: int | None = None,
) -> DataFrame:
    """Join to a lookup table with unique keys, broadcasting it if small and shuffling otherwise.

    Args:
        spread_by: Column used to salt the join when keys may be skewed. It should vary among rows
            with the same key.
        size: Upper bound on the lookup table's size, as an equivalent number of narrow rows.
            Defaults to its row count.
    """
    if (lookup_df.count() if size is None else size) <= get_broadcast_limit(
        df.sparkSession
    ):
        return df.join(broadcast(lookup_df), key, how)
    if spread_by is None:
        return df.join(lookup_df, key, how)
    return salted_join(df, lookup_df, key, spread_by, how)


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str, size: int | None = None
) -> DataFrame:
    """Join `df` to the `key` column of a lookup table, preserving the input's column order.

    Wrap the join key in a struct for null-safe matching.
    """
    key_name = unique_column_name(df, "key")
    keyed_df = df.withColumn(key_name, key)
    return look_up(
        keyed_df, lookup_df.withColumnRenamed("key", key_name), key_name, how, size=size
    ).drop(key_name)


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key of id and text hash to distinguish rows with null or duplicate ids."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("text"))
