"""A trained classifier, stored as a table of weighted trees that each score one class."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, posexplode, size
from pyspark.sql.types import ArrayType, DataType, DoubleType

from faultsift.functions import margins as margin_functions
from faultsift.operators import arrays
from faultsift.operators.boosting.forest import Forest, pack_trees, unpack_trees
from faultsift.operators.labels import LabelIndex
from faultsift.session import ship_package
from faultsift.sources import model_folders

MODEL_BYTES_SETTING = "spark.faultsift.boosting.modelBytes"
_DEFAULT_MODEL_BYTES = 2 << 30
# Memory used per node in a `Forest`.
_NODE_BYTES = 100

_COLUMNS = ("round_no", "class_index", "label", "weight", "nodes")


def check_model_size(spark: SparkSession, num_nodes: int) -> None:
    """Raise ValueError if the trees exceed the model memory limit for the driver and each task."""
    limit = int(spark.conf.get(MODEL_BYTES_SETTING, str(_DEFAULT_MODEL_BYTES)))
    if num_nodes * _NODE_BYTES > limit:
        raise ValueError(
            f"The trees take {num_nodes * _NODE_BYTES} bytes, but {MODEL_BYTES_SETTING} is {limit}; "
            "raise that, or train with fewer rounds or a lower max_rows"
        )


def build_tree_table(
    round_no: int, labels: LabelIndex, weight: float, trees: Sequence[np.ndarray]
) -> pa.Table:
    """Convert one round's trees to an Arrow table in the classifier's schema, one row per tree."""
    columns = [
        np.full(len(trees), round_no, np.int32),
        np.arange(len(trees), dtype=np.int32),
        labels.labels,
        np.full(len(trees), weight),
        pack_trees(trees),
    ]
    return pa.table(columns, list(_COLUMNS))


class Ensemble:
    """In-memory representation of a classifier's trees, used for scoring on executors."""

    def __init__(self, trees: pa.Table):
        trees = trees.sort_by([("round_no", "ascending"), ("class_index", "ascending")])
        self.forest = Forest(unpack_trees(trees["nodes"]))
        self.round_nos = trees["round_no"].to_numpy()
        self.classes = trees["class_index"].to_numpy()
        self.weights = trees["weight"].to_numpy()


class TreeClassifier:
    """Scores feature vectors. Each class's margin is the weighted sum of its trees' leaf scores.

    Args:
        trees: One row per tree, with columns round_no, class_index, label, weight and nodes.
        parameters: The hyperparameters used to train the classifier.
    """

    KIND = "boosted_trees"

    def __init__(self, trees: DataFrame, parameters: Mapping[str, Any] | None = None):
        self.trees = trees.select(*_COLUMNS)
        self.parameters = dict(parameters or {})

    @cached_property
    def _outline(self) -> list[Row]:
        """Per-tree metadata collected to the driver: one small row per round and class."""
        metadata_df = self.trees.select(
            "round_no", "class_index", "label", size("nodes").alias("nodes")
        )
        metadata = sorted(metadata_df.collect())
        if not metadata:
            raise ValueError("The classifier has no trees")
        return metadata

    @cached_property
    def labels(self) -> LabelIndex:
        """The class labels, in the same order as the margins and probabilities."""
        label_by_index = {tree.class_index: tree.label for tree in self._outline}
        return LabelIndex(
            [label_by_index[index] for index in range(len(label_by_index))]
        )

    @property
    def round_nos(self) -> list[int]:
        """The boosting round numbers in ascending order."""
        return sorted({tree.round_no for tree in self._outline})

    @cached_property
    def ensemble(self) -> Broadcast:
        """The broadcast `Ensemble`. The model size is checked before any trees are collected."""
        spark = self.trees.sparkSession
        check_model_size(spark, sum(tree.nodes for tree in self._outline))
        ship_package(spark)
        return spark.sparkContext.broadcast(Ensemble(self.trees.toArrow()))

    def apply(
        self,
        func: Callable[..., pa.Array],
        return_type: DataType,
        *inputs: Column | str,
    ) -> Column:
        """Return `func(ensemble, *inputs)` as an Arrow UDF column. Needs no shuffle or write."""
        ensemble = self.ensemble

        def apply_trees(*columns: pa.Array) -> pa.Array:
            return func(ensemble.value, *columns)

        return arrow_udf(apply_trees, return_type)(*inputs)

    def with_margins(
        self, df: DataFrame, features_col: str = "features", output_col: str = "margins"
    ) -> DataFrame:
        """Add an array column of per-class margins."""
        num_classes = len(self.labels)

        def compute_margins(ensemble: Ensemble, vectors: pa.Array) -> pa.Array:
            rows = arrays.unpack_vectors(vectors)
            margins = ensemble.forest.sum_by_group(
                rows, ensemble.weights, ensemble.classes, num_classes
            )
            return arrays.pack_matrix(margins)

        return df.withColumn(
            output_col,
            self.apply(compute_margins, ArrayType(DoubleType()), features_col),
        )

    def margins_by_round(
        self, df: DataFrame, features_col: str = "features"
    ) -> DataFrame:
        """Explode each row into one row per `round_no`, with cumulative `margins` to that round."""
        num_classes = len(self.labels)
        round_nos = self.round_nos

        def compute_cumulative_margins(
            ensemble: Ensemble, vectors: pa.Array
        ) -> pa.Array:
            groups = (
                np.searchsorted(round_nos, ensemble.round_nos) * num_classes
                + ensemble.classes
            )
            margins = ensemble.forest.sum_by_group(
                arrays.unpack_vectors(vectors),
                ensemble.weights,
                groups,
                len(round_nos) * num_classes,
            )
            return arrays.pack_matrix(
                margins.reshape(-1, len(round_nos), num_classes).cumsum(axis=1)
            )

        cumulative_margins = self.apply(
            compute_cumulative_margins, ArrayType(DoubleType()), features_col
        )
        scored_df = df.withColumn("margins", cumulative_margins)
        return (
            scored_df.select(
                "*", posexplode(lit(round_nos)).alias("_stage", "round_no")
            )
            .withColumn(
                "margins",
                F.slice("margins", col("_stage") * num_classes + 1, num_classes),
            )
            .drop("_stage")
        )

    def predicted_label(self, margins_col: str = "margins") -> Column:
        """Return the label with the largest margin, breaking ties by lowest class index."""
        return self.labels.decode(margin_functions.argmax_class(margins_col))

    def transform(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        """Add the `margins`, `predicted_label`, `probabilities` and `confidence` columns."""
        return self.with_margins(df, features_col).withColumns(
            {
                "predicted_label": self.predicted_label(),
                "probabilities": margin_functions.probabilities(),
                "confidence": margin_functions.confidence(),
            }
        )

    def save(self, path: str) -> None:
        """Save the trees, labels and parameters to a new directory."""
        model_folders.write_model(path, self.KIND, self.parameters, trees=self.trees)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeClassifier:
        """Load a classifier written by `save`."""
        parameters, tables = model_folders.read_model(spark, path, cls.KIND)
        return cls(tables["trees"], parameters)
