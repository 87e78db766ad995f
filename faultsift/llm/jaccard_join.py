"""Exact Jaccard similarity join and near-duplicate removal over word shingles.

Three steps reduce the work without missing any matches. Documents with identical shingle sets are
grouped into one equivalence class. Classes with too many shingles unique to them are pruned. The
remaining candidates are searched using the token-group matrix in `token_groups`. Shingles are
compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from faultsift.llm.components import connected_components
from faultsift.llm.frames import join_lookup, look_up, row_key
from faultsift.llm.token_groups import find_similar_sets
from faultsift.llm.words import distinct, split_batches, text_bytes, hash_words
from faultsift.operators.partitioning import materialize
from faultsift.session import ship_package

_SUB_BATCH_BYTES = 1 << 20
# Base of the polynomial hash that combines word hashes into a shingle. Any large odd number works.
_HASH_BASE = 0x2545F4914F6CDD1D


def _hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct shingle hashes. A text of under `width` words is one shingle."""
    word_hashes = hash_words(text)
    n_shingles = max(len(word_hashes) - width + 1, 1)
    hashes = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = hashes * _HASH_BASE + word_hashes[offset : offset + n_shingles]
    return distinct(hashes)


def _compute_shingle_sets(
    width: int, hash_limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SUB_BATCH_BYTES):
        shingle_sets = [
            _hash_shingles(text, width) for text in batch["text"].to_pylist()
        ]
        sampled_tokens = [tokens[tokens < hash_limit] for tokens in shingle_sets]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "digest": [xxhash.xxh3_128_digest(tokens) for tokens in shingle_sets],
                "size": [len(tokens) for tokens in shingle_sets],
                "tokens": pa.array(sampled_tokens, pa.list_(pa.int64())),
            }
        )


class JaccardJoin:
    """Self-join of a document table on the Jaccard similarity of word shingles.

    ASCII letters are lower-cased. A text's shingle set contains its distinct n-grams of `width`
    words; a shorter text forms a single shingle. Two documents match when intersection over union
    is at least `threshold`, compared using integer arithmetic. Rows with a null id, a null text or
    no words never match. Rows that share an id are each compared using their own text.
    """

    def __init__(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        width: int = 5,
        threshold: float = 0.8,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        ship_package(documents.sparkSession)
        self._documents = documents
        self._id_column = id_column
        self._text_column = text_column
        self._key = row_key(id_column, text_column)
        self._width = width
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)

    def _sets_of(
        self, documents: DataFrame, hash_fraction: Fraction | int
    ) -> DataFrame:
        """Return each row's `key` and its shingle set's `digest`, `size` and `tokens`.

        `tokens` only includes hashes in the lowest `hash_fraction` of the hash range.
        """
        texts = documents.select(self._key, text_bytes(self._text_column)).toDF(
            "key", "text"
        )
        return texts.mapInArrow(
            partial(
                _compute_shingle_sets, self._width, int(hash_fraction * 2**64) - 2**63
            ),
            f"key {texts.dtypes[0][1]}, digest binary, size long, tokens array<long>",
        )

    @cached_property
    def _rows(self) -> DataFrame:
        """Each row's `key`, set `size` and set `digest`, which is null if the row cannot match."""
        is_matchable = col("key.id").isNotNull() & (col("size") > 0)
        digest = when(is_matchable, col("digest")).alias("digest")
        return materialize(
            self._sets_of(self._documents, 0).select("key", "size", digest)
        )

    @cached_property
    def _classes(self) -> DataFrame:
        """One row per distinct shingle set: `digest`, `size`, `node` id and smallest `key`."""
        grouped = self._rows.where(col("digest").isNotNull()).groupBy("digest", "size")
        representatives = grouped.agg(F.min("key").alias("key"))
        return materialize(
            representatives.withColumn("node", monotonically_increasing_id())
        )

    @cached_property
    def _contenders(self) -> DataFrame:
        """The full shingle sets of the candidate classes that remain after pruning.

        A set cannot match if more than 1 - threshold of its shingles are unique to it. Counting
        unique shingles in only twice that fraction of the hash range is enough to prune most sets.
        The count is a lower bound, so pruning is safe; any set not ruled out goes on to the search.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        set_hash = xxhash64("digest").alias("owner")
        unique_shingle_counts = (
            self._sets_of(self._documents, 2 * (1 - self._threshold))
            .select(set_hash, "tokens")
            .select("owner", explode("tokens").alias("token"))
            .groupBy("token")
            .agg(F.min("owner").alias("owner"), F.max("owner").alias("last"))
            .where(col("owner") == col("last"))
            .groupBy("owner")
            .agg(count("*").alias("private"))
        )
        candidates = materialize(
            self._classes.select("*", set_hash)
            .join(unique_shingle_counts, "owner", "left")
            .fillna({"private": 0})
            .where(
                (col("size") - col("private")) * denominator >= col("size") * numerator
            )
            .select("key", "node", (col("private") / col("size")).alias("oddity"))
        )
        n_candidates = candidates.count()
        candidate_docs = join_lookup(
            self._documents, self._key, candidates.select("key"), "semi", n_candidates
        )
        shingle_sets = self._sets_of(candidate_docs, 1).select("key", "tokens")
        if not self._repeated.isEmpty():
            shingle_sets = shingle_sets.dropDuplicates(["key"])
        return materialize(
            look_up(shingle_sets, candidates, "key", size=n_candidates).drop("key")
        )

    @cached_property
    def _repeated(self) -> DataFrame:
        """The row keys that occur more than once."""
        return materialize(
            self._rows.groupBy("key").count().where("count > 1").select("key")
        )

    def _rows_with(self, classes: DataFrame) -> DataFrame:
        """Join each row to its class's `first` key, using its own key if it cannot match."""
        estimated_size = 2 * self._classes.count()
        joined_df = look_up(
            self._rows, classes, "digest", "left", spread_by="key", size=estimated_size
        )
        return joined_df.withColumn("first", coalesce("first", "key"))

    @cached_property
    def _components(self) -> DataFrame:
        """Each row with the smallest key in its connected component as `first`."""
        edges = find_similar_sets(self._contenders, self._threshold, all_links=False)
        root_edges = connected_components(edges.select("a", "b"))
        estimated_size = 2 * root_edges.count()
        node_roots = root_edges.union(root_edges.select("root", "root").distinct())
        matched_classes = look_up(
            self._classes, node_roots, "node", size=estimated_size
        )
        min_keys = matched_classes.groupBy("root").agg(F.min("key").alias("first"))
        labels = look_up(
            node_roots, min_keys, "root", spread_by="node", size=estimated_size
        )
        classes = look_up(self._classes, labels, "node", "left", size=estimated_size)
        component_key = coalesce("first", "key").alias("first")
        return self._rows_with(materialize(classes.select("digest", component_key)))

    def _per_row(self, df: DataFrame, group_column: str) -> DataFrame:
        return df.select("key.id", "size", "first.id").toDF(
            self._id_column, "n_shingles", group_column
        )

    def members(self) -> DataFrame:
        """Return each row's id, `n_shingles` and `class_id`, the smallest id with the same set."""
        classes = self._classes.select("digest", col("key").alias("first"))
        return self._per_row(self._rows_with(classes), "class_id")

    def links(self) -> DataFrame:
        """Return each matching pair of classes once, as `class_id` <= `other_id` and `similarity`.

        Near-duplicates all match each other, so this can be far larger than `components`.
        """
        edges = materialize(
            find_similar_sets(self._contenders, self._threshold, all_links=True)
        )
        for side, other_side in ("ab", "ba"):
            ids = self._classes.select("node", "key.id").toDF(side, f"id_{side}")
            edges = look_up(edges, ids, side, spread_by=other_side)
        return edges.select(
            least("id_a", "id_b").alias("class_id"),
            greatest("id_a", "id_b").alias("other_id"),
            (col("shared") / col("united")).alias("similarity"),
        )

    def components(self) -> DataFrame:
        """Return each row's id, `n_shingles` and `component_id` (its component's smallest id)."""
        return self._per_row(self._components, "component_id")

    def deduplicate(self) -> DataFrame:
        """Keep the row with the smallest id in each connected component.

        Unmatched rows are kept. Rows with the same id and text are reduced to one.
        """
        documents, key = self._documents, self._key
        duplicate_keys = self._components.where(col("key") != col("first")).select(
            "key"
        )
        excluded_keys = materialize(duplicate_keys.union(self._repeated).distinct())
        unique_df = join_lookup(documents, key, excluded_keys, "anti")
        if self._repeated.isEmpty():
            return unique_df
        repeated_df = join_lookup(
            documents, key, materialize(self._repeated.subtract(duplicate_keys)), "semi"
        )
        return unique_df.union(
            repeated_df.dropDuplicates([self._id_column, self._text_column])
        )
