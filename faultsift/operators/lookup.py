"""Compute a column from each row and a lookup table, such as a dictionary or a vocabulary.

A lookup table within the broadcast limit is broadcast, which avoids shuffling the input. A larger
one uses a shuffle join, in which each chunk of rows receives only the entries it may need. Both
strategies run the same function and produce the same result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial
from typing import Generic, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, LongType, StructField, StructType

from faultsift.operators import arrays
from faultsift.operators.partitioning import materialize, salted_join
from faultsift.session import ship_package

BROADCAST_ROWS_SETTING = "spark.faultsift.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000
_ROWS_PER_CHUNK = 4096

Side = TypeVar("Side")


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of small rows, such as terms, allowed in one broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)))


def collect_if_small(table: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect the table to the driver if it has at most `max_rows` rows, else return None."""
    collected = table.limit(max_rows + 1).toArrow()
    return collected if collected.num_rows <= max_rows else None


class Lookup(Generic[Side]):
    """A lookup table and a function that builds a searchable index of its entries for tasks.

    Args:
        table: The lookup entries.
        key: The join key, used when the table is too large to broadcast.
        build_index: Builds the searchable index from any subset of the entries.
        row_weight: The number of small rows that one entry counts as toward the broadcast limit.
    """

    def __init__(
        self,
        table: DataFrame,
        key: Column,
        build_index: Callable[[pa.Table], Side],
        row_weight: int = 1,
    ):
        self._table = table
        self._key = key
        self._prepare = build_index
        self._row_weight = row_weight

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        spark = self._table.sparkSession
        entries = collect_if_small(
            self._table, get_broadcast_limit(spark) // self._row_weight
        )
        return (
            None
            if entries is None
            else spark.sparkContext.broadcast(self._prepare(entries))
        )

    def add_column(
        self,
        df: DataFrame,
        output_col: str,
        data_type: DataType,
        compute: Callable[[Side, pa.Array], pa.Array],
        value: Column,
        get_keys: Callable[[Column], Column],
    ) -> DataFrame:
        """Add `output_col = compute(index, value)`. `get_keys(value)` lists keys a row may need."""
        ship_package(df.sparkSession)
        broadcast_index = self._broadcast
        if broadcast_index is None:
            return self._add_by_join(
                df, output_col, data_type, compute, value, get_keys
            )

        def look_up(values: pa.Array) -> pa.Array:
            return arrays.map_slices(partial(compute, broadcast_index.value), values)

        look_up.__name__ = compute.__name__
        return df.withColumn(output_col, arrow_udf(look_up, data_type)(value))

    def _add_by_join(
        self,
        df: DataFrame,
        output_col: str,
        data_type: DataType,
        compute: Callable[[Side, pa.Array], pa.Array],
        value: Column,
        get_keys: Callable[[Column], Column],
    ) -> DataFrame:
        build_index = self._prepare

        def look_up(chunk: pa.Table, entries: pa.Table) -> pa.Table:
            index = build_index(entries)
            values = chunk["_value"].combine_chunks()
            result = arrays.map_slices(partial(compute, index), values)
            return pa.table(
                {"_id": chunk["_id"], "_result": result.cast(to_arrow_type(data_type))}
            )

        # Materialize so that the generated IDs are stable across reads and task retries.
        with_ids_df = materialize(
            df.withColumns({"_id": monotonically_increasing_id(), "_value": value})
        )
        chunk_id = expr(f"_id div {_ROWS_PER_CHUNK}")

        # Deduplicate keys within each chunk, so even a hot key has only one row per chunk.
        chunk_keys_df = with_ids_df.select(
            chunk_id.alias("_for_chunk"), explode(get_keys(col("_value"))).alias("_key")
        ).distinct()
        lookup_df = self._table.withColumn("_key", self._key)
        entries_df = salted_join(
            materialize(chunk_keys_df), lookup_df, "_key", "_for_chunk"
        ).drop("_key")
        results_df = (
            with_ids_df.select(chunk_id.alias("_chunk"), "_id", "_value")
            .groupBy("_chunk")
            .cogroup(entries_df.groupBy("_for_chunk"))
            .applyInArrow(
                look_up,
                StructType(
                    [StructField("_id", LongType()), StructField("_result", data_type)]
                ),
            )
        )
        joined_df = with_ids_df.join(results_df, "_id").withColumn(
            output_col, col("_result")
        )
        return joined_df.drop("_id", "_value", "_result")


def broadcast_if_small(table: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if `max_rows`, an upper bound on the row count, is within the limit.

    A larger table uses a shuffle join, where adaptive query execution handles skewed keys.
    """
    return (
        broadcast(table)
        if max_rows <= get_broadcast_limit(table.sparkSession)
        else table
    )


def _terms_and_values(entries: pa.Table) -> tuple[pa.Array, pa.Array]:
    return entries["term"].combine_chunks(), entries["value"].combine_chunks()


def _values_of_tokens(
    side: tuple[pa.Array, pa.Array], token_lists: pa.Array
) -> pa.Array:
    terms, values = side
    offsets, tokens = arrays.unpack_lists(token_lists)
    return arrays.pack_lists(offsets, values.take(pc.index_in(tokens, value_set=terms)))


def look_up_tokens(
    df: DataFrame, table: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Add an array of each token's `value` from a table keyed by `term`, with null for no match."""
    lookup_df = table.select("term", value.alias("value"))
    data_type = ArrayType(lookup_df.schema["value"].dataType)
    return Lookup(lookup_df, col("term"), _terms_and_values).add_column(
        df, output_col, data_type, _values_of_tokens, col("tokens"), array_distinct
    )
