"""Size-bounded sampling of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length

from faultsift.functions.draws import DEFAULT_SEED, uniform
from faultsift.llm.words import text_bytes
from faultsift.operators.partitioning import materialize


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_rows: int = 20_000,
    max_bytes: int = 128 << 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample labelled documents by a hash of their id, up to `max_rows` or `max_bytes`.

    Returns the full `text` as bytes, its `label` and `draw`, the random sort key. Labels other than
    0 and 1, ids with conflicting labels and null ids are excluded. Rows are deduplicated by text
    and label so that a heavily duplicated text cannot dominate a model.
    """
    label = col(label_column).try_cast("double")
    sampled_labels = (
        labels.where(label.isin(0, 1))
        .select(col(id_column).alias("id"), label.cast("int").alias("label"))
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where(col("label") == col("highest"))
        .select(
            "id", "label", uniform(col("id"), "labelled sample", seed).alias("draw")
        )
        .orderBy("draw", "id")
        .limit(max_rows)
    )
    texts = documents.select(
        col(id_column).alias("id"), text_bytes(text_column).alias("text")
    )
    sample = materialize(
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("text", "label")
        .agg(F.min("draw").alias("draw"))
    )
    cumulative_bytes = F.sum(length("text")).over(Window.orderBy("draw")).alias("bytes")
    over_limit_df = sample.select("draw", cumulative_bytes).where(
        col("bytes") > max_bytes
    )
    cutoff = over_limit_df.agg(F.min("draw")).first()[0]
    return sample if cutoff is None else sample.where(col("draw") < cutoff)
