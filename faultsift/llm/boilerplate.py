"""Remove boilerplate lines that appear on many distinct sites.

A line's distinct site count is a better signal than its frequency: one site may repeat its own
line a million times, whereas a line on ten sites is a licence, a banner or a menu. Sites are
counted with one HyperLogLog sketch per line hash. Sketches are merged map-side and again after the
shuffle, so even the most frequent line costs one small row per task. Exact counts are computed
only for lines whose estimate is too close to the threshold to be reliable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from faultsift.llm.frames import join_lookup, let, look_up, row_key
from faultsift.llm.words import WHITE_SPACE
from faultsift.operators.partitioning import materialize, unique_column_name

# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 6


def _extract_line_occurrences(
    documents: DataFrame, key: Column, text_column: str, site: Column
) -> DataFrame:
    """Return one narrow row per non-blank line: `key`, `site`, line `number` and `line` hash."""
    keyed_df = documents.select(
        key.alias("key"), xxhash64(site).alias("site"), col(text_column).alias("text")
    )
    lines_df = keyed_df.select("key", "site", posexplode_outer(split("text", "\n")))
    trimmed_line = btrim("col", lit(WHITE_SPACE))
    return lines_df.where(trimmed_line != "").select(
        "key", "site", col("pos").alias("number"), xxhash64(trimmed_line).alias("line")
    )


def find_common_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Find the lines on at least `min_sites` distinct sites, given rows of `line` and `site`.

    Returns `line`, `n_sites`, and `is_exact`, which is false when `n_sites` is an estimate.
    """
    error_margin = math.ceil(
        min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(1 << sketch_bits)
    )
    estimates_df = materialize(
        occurrences.groupBy("line")
        .agg(hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n_sites"))
        .where(col("n_sites") >= min_sites - error_margin)
    )
    is_borderline = col("n_sites") < min_sites + error_margin
    borderline_df = estimates_df.where(is_borderline).select("line")
    line_sites_df = occurrences.select("line", "site").distinct()
    exact_counts_df = (
        look_up(line_sites_df, borderline_df, "line", "semi", spread_by="site")
        .groupBy("line")
        .agg(count("*").alias("n_sites"))
        .where(col("n_sites") >= min_sites)
    )
    approx_counts_df = estimates_df.where(~is_borderline).withColumn(
        "is_exact", lit(False)
    )
    return approx_counts_df.unionByName(
        exact_counts_df.withColumn("is_exact", lit(True))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return when(line_numbers.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )


def remove_boilerplate(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    site: Column | str = "source",
    min_sites: int = 4,
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines that appear on at least `min_sites` sites, and add `n_lines_removed`.

    Text is split on line feeds, and lines are compared by 64-bit hash after trimming ASCII
    whitespace. Blank lines are kept, and all remaining lines keep their order and exact bytes. No
    rows are dropped, including duplicates: null text stays null, and text that loses every line
    becomes empty. All rows with a null site count as a single site.

    Args:
        site: A column or expression, such as the host of a URL.
        keep_first: Keep each common line in the document with the smallest id that contains it, so
            that one copy of an article duplicated across many sites is retained.
        sketch_bits: Log2 of the number of registers per sketch. Lower values require more lines to
            be counted exactly.
    """
    if min_sites < 2:
        raise ValueError(f"min_sites must be at least 2, not {min_sites}")
    key = row_key(id_column, text_column)
    occurrences = materialize(
        _extract_line_occurrences(documents, key, text_column, site)
    )
    common_lines_df = materialize(
        find_common_lines(occurrences, min_sites, sketch_bits).select("line")
    )
    to_remove_df = look_up(occurrences, common_lines_df, "line", spread_by="key")
    if keep_first:
        first_keys_df = materialize(
            to_remove_df.groupBy("line").agg(F.min("key").alias("first"))
        )
        to_remove_df = look_up(occurrences, first_keys_df, "line", spread_by="key")
        to_remove_df = to_remove_df.where(col("key") != col("first"))

    numbers_column = unique_column_name(documents, "numbers")
    removals_df = materialize(
        to_remove_df.groupBy("key").agg(collect_set("number").alias(numbers_column))
    )
    n_removals = removals_df.agg(F.sum(size(numbers_column))).first()[0] or 0
    updated_columns = {
        text_column: _remove_lines(col(text_column), col(numbers_column)),
        "n_lines_removed": coalesce(array_size(numbers_column), lit(0)).cast("long"),
    }
    return (
        join_lookup(documents, key, removals_df, "left", n_removals)
        .withColumns(updated_columns)
        .drop(numbers_column)
    )
