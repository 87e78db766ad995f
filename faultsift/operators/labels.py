"""Class label validation and indexing."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, lit, nullif, when

from faultsift.sources import storage

log = logging.getLogger(__name__)

# Boosting grows one tree per class per round. More labels than this suggests the wrong column was chosen.
MAX_CLASSES = 10_000


def row_status(text_col: str = "text", label: str = "label") -> Column:
    """Classify each row as `null_text`, `null_label` or `usable`. Empty and blank values are usable."""
    return (
        when(col(text_col).isNull(), "null_text")
        .when(col(label).isNull(), "null_label")
        .otherwise("usable")
    )


class LabelIndex:
    """An ordered list of labels, matched exactly. A label's position is its class index.

    An index created by `fit` also holds the row count per label and the number of unlabelled rows.
    """

    def __init__(
        self, labels: Sequence[str], sizes: Sequence[int] = (), unlabelled_rows: int = 0
    ):
        self.labels = list(labels)
        self.sizes = list(sizes)
        self.unlabelled_rows = unlabelled_rows

    def __len__(self) -> int:
        return len(self.labels)

    @classmethod
    def fit(cls, df: DataFrame, label: str = "label") -> LabelIndex:
        """Index labels by descending count, then ascending value. Logs a warning if any are null."""
        counts_df = df.groupBy(col(label).cast("string")).count().limit(MAX_CLASSES + 2)
        counts_by_label = dict(counts_df.collect())
        null_count = counts_by_label.pop(None, 0)
        if len(counts_by_label) > MAX_CLASSES:
            raise ValueError(
                f"Column {label} has more than {MAX_CLASSES} different labels"
            )
        if null_count:
            log.warning("%d rows have a null %s and are set aside", null_count, label)
        labels = sorted(
            counts_by_label, key=lambda name: (-counts_by_label[name], name)
        )
        return cls(labels, [counts_by_label[name] for name in labels], null_count)

    def as_array(self) -> Column:
        """Return the labels as an array literal."""
        return lit(self.labels).cast("array<string>")

    def encode(self, label: Column) -> Column:
        """Map a label to its class index, or to null if the label is null or unknown."""
        position = array_position(self.as_array(), label.cast("string"))
        return (nullif(position, lit(0)) - 1).cast("int")

    def decode(self, class_index: Column) -> Column:
        """Map a class index to its label."""
        return get(self.as_array(), class_index)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the labels to a new JSON file."""
        storage.write_json(spark, path, self.labels)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LabelIndex:
        """Load an index written by `save`."""
        return cls(storage.read_json(spark, path))
