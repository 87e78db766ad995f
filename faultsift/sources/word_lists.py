"""Read and write word lists as UTF-8 text files with one entry per line."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from faultsift.sources import storage


def read_word_lists(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each named word list from its file or directory as (line_no, lexicon, line).

    Lines are read verbatim and may end in LF or CRLF. `line_no` starts at 1 for each list and
    continues across its files in filename order.
    """
    dfs = []
    for name, path in paths.items():
        storage.require_present(spark, path, f"{name} list")
        dfs.append(
            spark.read.text(path)
            .selectExpr(
                "value AS line",
                "_metadata.file_path AS file",
                "_metadata.file_block_start AS block",
                "monotonically_increasing_id() AS place_in_block",
            )
            .withColumn("lexicon", lit(name))
        )
    line_order_window = Window.partitionBy("lexicon").orderBy(
        "file", "block", "place_in_block"
    )
    line_no = row_number().over(line_order_window).cast("bigint")
    return reduce(DataFrame.union, dfs).select(
        line_no.alias("line_no"), "lexicon", "line"
    )


def write_word_lists(
    lines: DataFrame, names: Sequence[str], output_dir: str
) -> dict[str, str]:
    """Export each named list to one text file in line order, and return the paths by list name."""
    spark = lines.sparkSession
    with storage.publishing(spark, output_dir) as staging_path:
        (
            lines.where(col("lexicon").isin(*names))
            .repartition("lexicon")
            .sortWithinPartitions("lexicon", "line_no")
            .select("lexicon", "line")
            .write.option("maxRecordsPerFile", 0)
            .partitionBy("lexicon")
            .text(staging_path)
        )
        paths = {}
        for name in names:
            partition_dir = f"lexicon={name}"
            if not storage.exists(spark, f"{staging_path}/{partition_dir}"):
                storage.write_bytes(
                    spark, f"{staging_path}/{partition_dir}/empty.txt", b""
                )
            (filename,) = storage.list_names(spark, f"{staging_path}/{partition_dir}")
            paths[name] = f"{output_dir}/{partition_dir}/{filename}"
    return paths
