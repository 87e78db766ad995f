"""TF-IDF features over 1- to 3-grams."""

from __future__ import annotations

from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    count,
    desc,
    get,
    inline,
    lit,
    unwrap_udt,
    when,
)

from faultsift.functions.tokens import ngrams
from faultsift.operators import arrays
from faultsift.operators.common_ngrams import count_top_ngrams
from faultsift.operators.lookup import Lookup, broadcast_if_small
from faultsift.operators.ngram_counts import MAX_N, MIN_DOC_FREQ, count_ngrams, idf
from faultsift.operators.partitioning import (
    materialize,
    add_row_number_and_lag,
    release_materialized,
    top_k,
)
from faultsift.operators.sequences import SequenceIndex
from faultsift.sources import model_folders

VOCABULARY_SIZE = 262_144

# Bucket key for ranking terms. Beyond the alphabetic scripts, 256 code points share one `initial`.
_BUCKET_COLUMNS = ["occurrences", "initial", "n"]
_ALPHABETS_END = 0x3000


class _VocabularyIndex:
    """In-memory lookup index of n-grams and their idf weights."""

    def __init__(self, entries: pa.Table):
        entries = entries.sort_by("feature_index")
        offsets, tokens = arrays.unpack_lists(pc.split_pattern(entries["term"], " "))
        encoded = tokens.dictionary_encode()
        self._tokens = arrays.TermIndex(encoded.dictionary)
        self._index = SequenceIndex(offsets, encoded.indices.to_numpy())
        self._features = entries["feature_index"].to_numpy()
        self._weights = entries["idf"].to_numpy()

    def weigh(self, token_lists: pa.Array) -> arrays.SparseRows:
        """Return one sparse row per document of n-gram counts multiplied by their idf weights."""
        offsets, tokens = arrays.unpack_lists(token_lists)
        doc_ids = arrays.owners(offsets)
        token_ids = self._tokens.of(tokens)
        matches = self._index.find(
            token_ids, np.flatnonzero(token_ids >= 0), offsets[1:][doc_ids]
        )
        pairs, counts = np.unique(
            doc_ids[matches.starts] << 32 | matches.entries, return_counts=True
        )
        entry_ids = pairs & 0xFFFFFFFF
        return arrays.SparseRows(
            np.searchsorted(pairs >> 32, np.arange(len(offsets))),
            self._features[entry_ids],
            counts * self._weights[entry_ids],
        )


class TfidfModel:
    """A vocabulary with an idf weight per term.

    Args:
        terms: One row per term, with at least (feature_index, n, term, idf).
        width: The feature vector dimension; inferred from `terms` by default.
        max_n: The maximum n-gram length.
    """

    KIND = "tfidf"

    def __init__(self, terms: DataFrame, width: int | None = None, max_n: int = MAX_N):
        self.terms = terms
        self._given_width = width
        self._max_n = max_n
        # Zero-weight terms (the majority) keep their feature index but are never sent to tasks.
        self._weighted = terms.where(col("idf") != 0)
        self._lookup = Lookup(
            self._weighted.select("feature_index", "term", "idf"),
            col("term"),
            _VocabularyIndex,
        )

    @cached_property
    def width(self) -> int:
        """The feature vector dimension."""
        if self._given_width is not None:
            return self._given_width
        return self.terms.agg(F.max("feature_index") + 1).first()[0] or 0

    def transform(self, df: DataFrame, output: str = "features") -> DataFrame:
        """Add a sparse, unnormalised TF-IDF vector (count times idf) computed from `tokens`."""
        width = self.width

        def compute_tfidf_vectors(
            vocabulary: _VocabularyIndex, token_lists: pa.Array
        ) -> pa.Array:
            return arrays.pack_sparse_vectors(vocabulary.weigh(token_lists), width)

        def build_ngrams(tokens: Column) -> Column:
            return concat(*(ngrams(tokens, n) for n in range(1, self._max_n + 1)))

        return self._lookup.add_column(
            df, output, VectorUDT(), compute_tfidf_vectors, col("tokens"), build_ngrams
        )

    def unweighted(self) -> TfidfModel:
        """Return a model that produces raw counts over the same vocabulary."""
        return TfidfModel(
            self.terms.withColumn("idf", lit(1.0)), self.width, self._max_n
        )

    def restricted_to(self, selected_terms: DataFrame) -> TfidfModel:
        """Return a model limited to the given `term` values, e.g. the output of `select_terms`."""
        terms = self._weighted.join(selected_terms, "term", "left_semi")
        return TfidfModel(materialize(terms), self.width, self._max_n)

    def to_rows(self, df: DataFrame, features: str = "features") -> DataFrame:
        """Explode feature vectors to one row per non-zero `value`, joined to the vocabulary."""
        vector = unwrap_udt(features)
        entries = inline(arrays_zip(vector["indices"], vector["values"]))
        exploded = df.select(
            *df.drop(features).columns, entries.alias("feature_index", "value")
        )
        return exploded.join(
            broadcast_if_small(self._weighted, self.width), "feature_index"
        )

    def with_term(self, df: DataFrame) -> DataFrame:
        """Add the `term` for each row's `feature_index`."""
        term_lookup = self.terms.select("feature_index", "term")
        return df.join(
            broadcast_if_small(term_lookup, self.width), "feature_index", "left"
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        settings = {"width": self.width, "max_n": self._max_n}
        model_folders.write_model(path, self.KIND, settings, terms=self.terms)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TfidfModel:
        """Load a model written by `save`."""
        settings, tables = model_folders.read_model(spark, path, cls.KIND)
        return cls(tables["terms"], **settings)


def _leading_heaps(counts: DataFrame, size: int) -> pa.Table:
    """Return the buckets that overlap the top `size` ranks for each n.

    `ahead` is the number of terms ranked before the bucket. Every bucket holds at least one term,
    so at most `size` buckets are returned for each n.
    """
    window = Window.partitionBy("n").orderBy(desc("occurrences"), "initial")
    return (
        counts.groupBy(*_BUCKET_COLUMNS)
        .agg(count("*").alias("terms"))
        .withColumn("ahead", F.sum("terms").over(window) - col("terms"))
        .where(col("ahead") < size)
        .toArrow()
    )


def fit_tfidf(
    df: DataFrame,
    vocabulary_size: int = VOCABULARY_SIZE,
    min_doc_freq: int = MIN_DOC_FREQ,
    max_n: int = MAX_N,
) -> TfidfModel:
    """Fit idf weights for the most frequent n-grams of each length in `tokens`, ties broken by term.

    Features are indexed in that order, shorter n-grams first. The model's `terms` also include
    `term_index` (the zero-based rank within each n), `occurrences` and `doc_freq`.

    To avoid a global sort, terms are bucketed by count and first character. The bucket sizes give
    each bucket's rank offset, and only the top buckets are then sorted, each independently.
    """
    code_point = F.ascii("term")
    initial = when(code_point < _ALPHABETS_END, code_point).otherwise(
        code_point - code_point % 256
    )
    top_ngrams = count_top_ngrams(df, vocabulary_size, max_n)
    counts = top_ngrams.withColumn("initial", initial)
    buckets = _leading_heaps(counts, vocabulary_size)
    n = buckets["n"].to_numpy()
    sizes = buckets["terms"].to_numpy()
    n_docs = int(buckets["occurrences"].to_numpy()[n == 0].sum())
    widths = [
        min(int(sizes[n == length].sum()), vocabulary_size)
        for length in range(1, max_n + 1)
    ]

    bucket_offsets = df.sparkSession.createDataFrame(buckets.filter(n > 0))
    candidates = counts.join(
        broadcast_if_small(bucket_offsets, len(buckets)), _BUCKET_COLUMNS
    )
    ranked = top_k(
        candidates,
        _BUCKET_COLUMNS,
        ["term"],
        vocabulary_size,
        int(sizes.max(initial=0)),
    )
    term_index = (col("ahead") + col("rank") - 1).cast("int")
    feature_offset = get(lit(list(accumulate(widths, initial=0))), col("n") - 1)
    terms = ranked.where(term_index < vocabulary_size).select(
        (feature_offset + term_index).alias("feature_index"),
        "n",
        "term",
        idf(col("doc_freq"), n_docs, min_doc_freq).alias("idf"),
        term_index.alias("term_index"),
        "occurrences",
        "doc_freq",
    )
    model = TfidfModel(materialize(terms), sum(widths), max_n)
    release_materialized(top_ngrams)
    return model


def fit_word_counts(df: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> TfidfModel:
    """Fit a raw-count model on the unigrams in `tokens` meeting `min_doc_freq`, indexed by term order."""
    counts = count_ngrams(df, max_n=1)
    frequent = counts.where((col("n") == 1) & (col("doc_freq") >= min_doc_freq))
    terms = add_row_number_and_lag(frequent.select("n", "term"), [], ["term"]).select(
        (col("place") - 1).alias("feature_index"), "n", "term", lit(1.0).alias("idf")
    )
    return TfidfModel(materialize(terms), max_n=1)
