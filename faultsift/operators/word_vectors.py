"""Word embeddings and mean-pooled document vectors."""

from __future__ import annotations

import math
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_distinct, col, lit, size

from faultsift.operators import arrays
from faultsift.operators.lookup import Lookup, look_up_tokens
from faultsift.sources import model_folders

# Number of vector elements that count as one short row when estimating broadcast size.
_VALUES_PER_ROW = 32


class _EmbeddingIndex:
    """In-memory lookup index of word vectors, with each dimension stored contiguously."""

    def __init__(self, width: int, entries: pa.Table):
        self._terms = arrays.TermIndex(entries["term"].combine_chunks())
        values = arrays.unpack_lists(entries["vector"])[1].to_numpy()
        self._numbers = np.ascontiguousarray(values.reshape(-1, width).T)

    def means(self, token_lists: pa.Array) -> np.ndarray:
        """Return the sum of each document's word vectors divided by its total token count."""
        offsets, tokens = arrays.unpack_lists(token_lists)
        word_ids = self._terms.of(tokens)
        doc_ids, word_ids = arrays.owners(offsets)[word_ids >= 0], word_ids[
            word_ids >= 0
        ].astype(np.intp)
        sums = [
            np.bincount(doc_ids, dim.take(word_ids), len(token_lists))
            for dim in self._numbers
        ]
        return (np.array(sums) / np.maximum(np.diff(offsets), 1)).T


class WordVectors:
    """An embedding table of (term, vector), with one row per term and a fixed vector dimension.

    `settings` holds the training hyperparameters, if known.
    """

    KIND = "word2vec"

    def __init__(
        self, vectors: DataFrame, width: int | None = None, settings: dict | None = None
    ):
        self.vectors = vectors
        self.settings = settings
        self._given_width = width

    @classmethod
    def from_stock_model(cls, model: Word2VecModel) -> WordVectors:
        """Create word vectors from a fitted MLlib model."""
        vector = vector_to_array("vector", "float32").alias("vector")
        vectors = model.getVectors().select(col("word").alias("term"), vector)
        return cls(vectors, model.getVectorSize())

    @cached_property
    def width(self) -> int:
        """The vector dimension."""
        if self._given_width is not None:
            return self._given_width
        first_row = self.vectors.select(size("vector")).first()
        if first_row is None:
            raise ValueError("The table of word vectors is empty")
        return first_row[0]

    @cached_property
    def _lookup(self) -> Lookup:
        row_weight = math.ceil(self.width / _VALUES_PER_ROW)
        table = self.vectors.select("term", "vector")
        return Lookup(
            table, col("term"), partial(_EmbeddingIndex, self.width), row_weight
        )

    def transform(self, df: DataFrame, output: str = "features") -> DataFrame:
        """Add the mean vector of `tokens`, counting out-of-vocabulary tokens as zero vectors."""

        def compute_mean_vectors(
            index: _EmbeddingIndex, token_lists: pa.Array
        ) -> pa.Array:
            return arrays.pack_dense_vectors(index.means(token_lists))

        return self._lookup.add_column(
            df, output, VectorUDT(), compute_mean_vectors, col("tokens"), array_distinct
        )

    def with_known_count(self, df: DataFrame, output: str = "n_known") -> DataFrame:
        """Add the number of in-vocabulary `tokens`."""
        flagged = look_up_tokens(df, self.vectors, lit(True), output)
        return flagged.withColumn(output, size(array_compact(output)))

    def save(self, path: str) -> None:
        """Save the vectors to a new directory."""
        metadata = {"width": self.width, "settings": self.settings}
        model_folders.write_model(path, self.KIND, metadata, vectors=self.vectors)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordVectors:
        """Load vectors written by `save`."""
        metadata, tables = model_folders.read_model(spark, path, cls.KIND)
        return cls(tables["vectors"], **metadata)
