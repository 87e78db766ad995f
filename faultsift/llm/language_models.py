"""Score documents by the difference in cross-entropy between a target and a background model.

This is the selection criterion of Moore and Lewis, "Intelligent Selection of Language Model
Training Data", 2010. Both are word bigram models with a shared vocabulary. Counts from the larger
corpus are scaled to the size of the smaller one, so that smoothing affects both equally:

    P(w | v) = (kept(v, w) + spare(v) P(w)) / (count(v) + smoothing)

`kept` is the discounted bigram count: one is subtracted so that a training document's own
occurrence does not inflate its probability. `spare` is the remaining backoff mass. A token's loss
is then a per-word cost, minus a gain if its bigram has a positive discounted count.

The vocabulary and bigram tables grow with the corpus, so only frequent words and their common
bigrams are broadcast. Texts are tokenized once into chunks of token ids, and each chunk looks up
its remaining words and bigrams with a shuffle join, deduplicating the keys first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
)

from faultsift.llm import packets
from faultsift.llm.words import (
    dictionary_encode_words,
    distinct,
    find_in_sorted,
    split_batches,
    text_bytes,
)
from faultsift.operators import arrays
from faultsift.operators.lookup import get_broadcast_limit
from faultsift.operators.partitioning import materialize, release_materialized
from faultsift.session import ship_package

_MODEL_COLUMNS = ("target", "background")
# A token's count in each corpus, and the summed discounted counts of bigrams that start with it.
_COUNT_COLUMNS = (*_MODEL_COLUMNS, "target_kept", "background_kept")
# Reserved token ids; frequent words come next, then rare words. `_EDGE` marks text boundaries.
_EDGE, _UNKNOWN = 0, 1
_TOKEN_BITS = 32
_MAX_TOKEN_ID = (1 << 31) - 1
# Losses are stored as integer millionths of a nat so that sums are independent of order.
_FIXED_POINT_SCALE = 1_000_000
_SUB_BATCH_BYTES = 4 << 20


def _columns_to_matrix(
    batch: pa.Table | pa.RecordBatch, names: tuple[str, ...]
) -> np.ndarray:
    """Stack the named columns as the rows of a matrix."""
    return np.stack([batch[name].to_numpy() for name in names])


def _long_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)


def _sums(names: tuple[str, ...] = _MODEL_COLUMNS) -> list[Column]:
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in names]


def _to_fixed_point(nats: np.ndarray) -> np.ndarray:
    return np.rint(nats * _FIXED_POINT_SCALE).astype(np.int64)


def _encode_bigrams(tokens: np.ndarray) -> np.ndarray:
    """Pack each pair of consecutive token ids into one integer."""
    return tokens[:-1] << _TOKEN_BITS | tokens[1:]


def _decode_bigrams(bigrams: np.ndarray) -> np.ndarray:
    """Unpack bigrams into a two-row matrix of first and second token ids."""
    return np.stack([bigrams >> _TOKEN_BITS, bigrams & _MAX_TOKEN_ID])


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the per-key sums of each row of `values`."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.stack(
        [np.add.reduceat(row[order], starts) for row in values]
    )


class _FrequentVocabulary(NamedTuple):
    """Sorted hashes and token ids of the frequent words broadcast to every task."""

    hashes: np.ndarray
    tokens: np.ndarray

    @property
    def first_rare(self) -> int:
        return len(self.tokens) + _UNKNOWN + 1


class _SmoothingFormula(NamedTuple):
    """Smoothing formulas for both models, on matrices with a row for each of `_COUNT_COLUMNS`."""

    smoothing: float
    mass: int
    scales: np.ndarray

    def spare(self, token_counts: np.ndarray) -> np.ndarray:
        return (token_counts[:2] - token_counts[2:]) * self.scales + self.smoothing

    def unigram(self, token_counts: np.ndarray) -> np.ndarray:
        return (token_counts[:2] * self.scales + 1) / self.mass

    def costs(self, token_counts: np.ndarray) -> np.ndarray:
        total_mass = token_counts[:2] * self.scales + self.smoothing
        return _to_fixed_point(
            -np.log(self.unigram(token_counts) * self.spare(token_counts) / total_mass)
        )

    def gains(
        self,
        bigram_counts: np.ndarray,
        context_counts: np.ndarray,
        word_counts: np.ndarray,
    ) -> np.ndarray:
        backoff = self.spare(context_counts) * self.unigram(word_counts)
        return _to_fixed_point(
            np.log1p(np.maximum(bigram_counts - 1, 0) * self.scales / backoff)
        )


class _BroadcastModel(NamedTuple):
    """The parameters of both models that are broadcast to every task."""

    costs: np.ndarray
    bigrams: np.ndarray
    gains: np.ndarray


def _tokenize_into_chunks(texts: DataFrame, frequent_vocab: Broadcast) -> DataFrame:
    """Tokenize texts into materialized, numbered chunks of document `ids` and token `codes`.

    Words outside the frequent vocabulary get chunk-local codes, and their hashes are stored in
    `wanted` for a later lookup.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = frequent_vocab.value
        for batch in split_batches(batches, _SUB_BATCH_BYTES):
            hashes, word_indices, offsets = dictionary_encode_words(batch["text"])
            order = np.argsort(hashes)
            positions = find_in_sorted(vocab.hashes, hashes[order])
            codes = np.empty_like(hashes)
            rare_indices = order[positions < 0]
            codes[order[positions >= 0]] = vocab.tokens[positions[positions >= 0]]
            codes[rare_indices] = vocab.first_rare + np.arange(len(rare_indices))
            yield pa.record_batch(
                {
                    "ids": arrays.pack_lists(np.array([0, len(batch)]), batch["id"]),
                    "n_tokens": [len(word_indices) + len(batch)],
                    "codes": [
                        packets.pack(np.insert(codes[word_indices], offsets, _EDGE))
                    ],
                    "wanted": [packets.pack(hashes[rare_indices])],
                }
            )

    schema = (
        f"ids array<{texts.dtypes[0][1]}>, n_tokens long, codes binary, wanted binary"
    )
    chunks = texts.mapInArrow(encode, schema)
    return materialize(chunks.withColumn("chunk", monotonically_increasing_id()))


def _tokens(
    codes: np.ndarray, first_rare_id: int, rare_token_ids: np.ndarray
) -> np.ndarray:
    """Resolve chunk-local codes to token ids, mapping out-of-vocabulary words to `_UNKNOWN`."""
    tokens = codes.copy()
    is_rare = codes >= first_rare_id
    tokens[is_rare] = np.maximum(rare_token_ids, _UNKNOWN)[
        codes[is_rare] - first_rare_id
    ]
    return tokens


def _compute_partial_losses(
    common: Broadcast, buckets: int, chunk: pa.Table, lookup_values: np.ndarray
) -> pa.Table:
    """Compute a chunk's per-text loss `sums`, excluding the gains of non-broadcast bigrams.

    Those bigrams are listed in `wanted` for a later lookup. `repeats` holds their occurrence
    counts, and `texts` holds the text index of each occurrence.
    """
    costs, common_bigrams, gains = common.value
    (codes,), first_rare_id = packets.unpack(chunk["codes"][0], 1), costs.shape[1]
    bigrams = _encode_bigrams(_tokens(codes, first_rare_id, lookup_values[0]))
    offsets = np.flatnonzero(codes == _EDGE)
    positions = arrays.positions_in(pa.array(bigrams), pa.array(common_bigrams))
    rare_costs = np.where(lookup_values[0] > 0, lookup_values[1:], costs[:, [_UNKNOWN]])
    losses = [
        np.add.reduceat(
            np.append(cost, rare_cost)[codes[1:]] - np.append(gain, 0)[positions],
            offsets[:-1],
        )
        for cost, rare_cost, gain in zip(costs, rare_costs, gains)
    ]
    rare_bigrams = bigrams[positions < 0]
    text_indices = arrays.owners(offsets)[positions < 0]
    order = np.argsort(rare_bigrams)
    order = order[packets.argsort_by_bucket(rare_bigrams[order], buckets)]
    starts = np.flatnonzero(np.diff(rare_bigrams[order], prepend=-1))
    return pa.table(
        {
            "chunk": chunk["chunk"],
            "ids": chunk["ids"],
            "sums": [packets.pack(np.diff(offsets), *losses)],
            "wanted": [packets.pack(rare_bigrams[order[starts]])],
            "repeats": [packets.pack(np.diff(starts, append=len(order)))],
            "texts": [packets.pack(text_indices[order])],
        }
    )


def _finalize_losses(chunk: pa.Table, gains: np.ndarray) -> pa.Table:
    """Apply rare-bigram gains to a `_compute_partial_losses` chunk, returning one row per text."""
    n_tokens, *losses = packets.unpack(chunk["sums"][0], 3)
    (repeats,), (text_indices,) = (
        packets.unpack(chunk[name][0], 1) for name in ("repeats", "texts")
    )
    for loss, gain in zip(losses, gains):
        np.subtract.at(loss, text_indices, gain.repeat(repeats))
    ids = arrays.unpack_lists(chunk["ids"])[1]
    return pa.table(
        {"id": ids, "n_tokens": n_tokens, **dict(zip(_MODEL_COLUMNS, losses))}
    )


@dataclass(frozen=True)
class MatchedModels:
    """A target and a background language model; see `fit_matched_models`.

    Attributes:
        frequent: The broadcast `_FrequentVocabulary`.
        common: The broadcast `_BroadcastModel`.
        rare_words: Token ids and costs of the remaining vocabulary, keyed by word hash.
        rare_gains: Gains of the bigrams that are not broadcast.
    """

    frequent: Broadcast
    common: Broadcast
    rare_words: packets.PackedTable
    rare_gains: packets.PackedTable

    def score(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return `n_tokens`, `target_loss`, `background_loss` and their difference `score` per id.

        Losses are in nats per token over the whole text; a lower score is closer to the target.
        The end-of-text marker counts as a token, and is the only token of a null or empty text.
        Rows that share an id, including null, are averaged together, so duplicating a row leaves
        its losses unchanged.
        """
        texts = documents.select(id_column, text_bytes(text_column)).toDF("id", "text")
        id_type = texts.dtypes[0][1]
        chunks = _tokenize_into_chunks(texts, self.frequent)
        n_tokens = chunks.agg(*_sums(("n_tokens",))).first()[0]
        rare_gains = self.rare_gains.for_keys(n_tokens)
        partial_losses = materialize(
            self.rare_words.for_keys(n_tokens).look_up(
                chunks,
                partial(_compute_partial_losses, self.common, rare_gains.buckets),
                f"chunk long, ids array<{id_type}>, sums binary, wanted binary, repeats binary, "
                "texts binary",
            )
        )
        release_materialized(chunks)
        schema = f"id {id_type}, {_long_columns_ddl('n_tokens', *_MODEL_COLUMNS)}"
        losses_by_id = rare_gains.look_up(
            partial_losses, _finalize_losses, schema, ordered=True
        ).groupBy("id")
        normalizer = col("n_tokens") * float(_FIXED_POINT_SCALE)
        return losses_by_id.agg(F.sum("n_tokens").alias("n_tokens"), *_sums()).select(
            col("id").alias(id_column),
            "n_tokens",
            *(
                (col(model) / normalizer).alias(f"{model}_loss")
                for model in _MODEL_COLUMNS
            ),
            ((col("target") - col("background")) / normalizer).alias("score"),
        )


def _count_by_corpus(
    keys: np.ndarray, corpus_ids: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Yield each non-empty corpus's sorted distinct keys and one count column per model."""
    for corpus_id in np.flatnonzero(np.bincount(corpus_ids)):
        unique_keys, counts = np.unique(
            keys[corpus_ids == corpus_id], return_counts=True
        )
        yield [
            unique_keys,
            *(counts * (model == corpus_id) for model in range(len(_MODEL_COLUMNS))),
        ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SUB_BATCH_BYTES):
        hashes, word_indices, offsets = dictionary_encode_words(batch["text"])
        corpus_ids = batch["corpus"].to_numpy().repeat(np.diff(offsets))
        for unique_indices, *counts in _count_by_corpus(word_indices, corpus_ids):
            yield pa.record_batch(
                [hashes[unique_indices], *counts], ["key", *_MODEL_COLUMNS]
            )


def _find_rare_count_threshold(vocabulary: DataFrame) -> int:
    """Return the lowest count such that all more frequent words fit the broadcast limit."""
    remaining_capacity = get_broadcast_limit(vocabulary.sparkSession)
    # Safe to collect: n tokens have fewer than sqrt(2n) distinct word counts.
    histogram = vocabulary.groupBy(greatest(*_MODEL_COLUMNS)).count().collect()
    for count, n_words in sorted(histogram, reverse=True):
        remaining_capacity -= n_words
        if remaining_capacity < 0:
            return count
    return 0


def _assign_rare_token_ids(
    words: DataFrame, first_rare_id: int, buckets: int
) -> DataFrame:
    """Add a `token` id and materialize. Ids are assigned per bucket, so they may have gaps."""
    bucket = pmod("key", lit(buckets))
    position = (
        row_number().over(Window.partitionBy(bucket).orderBy("key")).cast("long") - 1
    )
    words_with_ids = materialize(
        words.withColumn("token", first_rare_id + position * buckets + bucket)
    )
    if (words_with_ids.agg(F.max("token")).first()[0] or first_rare_id) > _MAX_TOKEN_ID:
        raise ValueError("The words are too many to number; raise min_word_count")
    return words_with_ids


def _count_bigrams(
    texts: DataFrame, frequent_vocab: Broadcast, rare_tokens: packets.PackedTable
) -> DataFrame:
    """Materialize the `counts` of repeated bigrams, with one chunk per bucket.

    Each chunk lists its rare token ids in `wanted` for a later lookup.
    """
    first_rare_id = frequent_vocab.value.first_rare
    buckets = rare_tokens.buckets

    def count_chunk(chunk: pa.Table, lookup_values: np.ndarray) -> pa.Table:
        tokens = _tokens(
            packets.unpack(chunk["codes"][0], 1)[0], first_rare_id, lookup_values[0]
        )
        lengths = np.diff(np.flatnonzero(tokens == _EDGE))
        corpus_ids = arrays.unpack_lists(chunk["ids"])[1].to_numpy().repeat(lengths)
        corpus_counts = _count_by_corpus(_encode_bigrams(tokens), corpus_ids)
        return pa.concat_tables(
            packets.partition_by_bucket(buckets, *columns) for columns in corpus_counts
        )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        entries = packets.unpack_all(bucket["packet"], 3)
        bigrams, counts = _sum_by_key(entries[0], entries[1:])
        is_repeated = counts.max(axis=0) > 1
        tokens = _decode_bigrams(bigrams[is_repeated])
        return pa.table(
            {
                "chunk": bucket["bucket"][:1],
                "counts": [packets.pack(bigrams[is_repeated], *counts[:, is_repeated])],
                "wanted": [packets.pack(distinct(tokens[tokens >= first_rare_id]))],
            }
        )

    chunks = _tokenize_into_chunks(
        texts.withColumnRenamed("corpus", "id"), frequent_vocab
    )
    by_bucket = rare_tokens.look_up(chunks, count_chunk, packets.BUCKET_SCHEMA).groupBy(
        "bucket"
    )
    bigram_counts = materialize(
        by_bucket.applyInArrow(merge_counts, "chunk long, counts binary, wanted binary")
    )
    release_materialized(chunks)
    return bigram_counts


def _sum_kept_by_token(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sub_batch in arrays.pieces(batch):
            entries = packets.unpack_all(sub_batch["counts"], 3)
            tokens, discounted_counts = _sum_by_key(
                entries[0] >> _TOKEN_BITS, np.maximum(entries[1:] - 1, 0)
            )
            yield pa.record_batch(
                [tokens, *discounted_counts], ["token", *_COUNT_COLUMNS[2:]]
            )


def _compute_word_costs(
    formula: _SmoothingFormula, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs = formula.costs(_columns_to_matrix(batch, _COUNT_COLUMNS))
        yield pa.record_batch(
            [batch["key"], batch["token"], *costs], ["key", "token", *_MODEL_COLUMNS]
        )


def _compute_bigram_gains(
    formula: _SmoothingFormula,
    frequent_counts: Broadcast,
    least: np.ndarray,
    chunk: pa.Table,
    rare_counts: np.ndarray,
) -> pa.Table:
    """Compute the gains for a chunk of bigram counts.

    Bigrams that reach the minimum count `least` in either model go in the `common` column.
    """
    entries = packets.unpack(chunk["counts"][0], 3)
    (rare_token_ids,) = packets.unpack(chunk["wanted"][0], 1)
    bigrams = entries[0]
    bigram_counts = entries[1:]
    token_counts = []
    for tokens in _decode_bigrams(bigrams):
        is_rare = tokens >= frequent_counts.value.shape[1]
        token_counts.append(
            frequent_counts.value[:, np.where(is_rare, _UNKNOWN, tokens)]
        )
        token_counts[-1][:, is_rare] = rare_counts[
            :, rare_token_ids.searchsorted(tokens[is_rare])
        ]
    gains = np.vstack([bigrams, formula.gains(bigram_counts, *token_counts)])
    is_common = (bigram_counts >= least).any(axis=0)
    return pa.table(
        {
            "bucket": chunk["chunk"],
            "packet": [packets.pack(*gains[:, ~is_common])],
            "common": [packets.pack(*gains[:, is_common])],
        }
    )


def fit_matched_models(
    target: DataFrame,
    background: DataFrame,
    *,
    text_column: str = "text",
    min_word_count: int = 2,
    smoothing: float = 100.0,
    common_share: float = 2e-6,
) -> MatchedModels:
    """Fit target and background models from the word and bigram counts of both full corpora.

    Words are compared by a 64-bit hash after ASCII lower-casing. Duplicate rows are counted each
    time they occur. If either corpus is empty, both models are uniform and all scores are 0.

    Args:
        min_word_count: Minimum combined count across both corpora for a word to be in the
            vocabulary. Both models map all other words to the same unknown token. The most frequent
            words are broadcast, up to the session's limit, and the rest are joined; this split
            does not affect scores.
        smoothing: Pseudo-count added to each context, distributed by unigram probability.
        common_share: Minimum relative frequency for a bigram to be broadcast instead of joined.
            Does not affect scores.
    """
    if min(min_word_count, smoothing, common_share) <= 0:
        raise ValueError("min_word_count, smoothing and common_share must be positive")
    spark = target.sparkSession
    ship_package(spark)
    sc = spark.sparkContext
    corpora = [
        df.select(lit(corpus_id).alias("corpus"), text_bytes(text_column).alias("text"))
        for corpus_id, df in enumerate((target, background))
    ]
    texts = corpora[0].union(corpora[1])

    word_counts = texts.mapInArrow(
        _count_words, _long_columns_ddl("key", *_MODEL_COLUMNS)
    )
    word_counts = materialize(word_counts.groupBy("key").agg(*_sums()))
    n_words = np.array(word_counts.agg(*_sums()).first())
    n_texts = np.array([corpus.count() for corpus in corpora])
    n_tokens = n_words + n_texts
    vocabulary = word_counts.where(col("target") + col("background") >= min_word_count)
    vocab_size, *n_in_vocab = vocabulary.agg(F.count("*"), *_sums()).first()
    scales = (n_tokens.min() / np.maximum(n_tokens, 1))[:, None]
    formula = _SmoothingFormula(
        smoothing, int(n_tokens.min()) + vocab_size + _UNKNOWN + 1, scales
    )
    buckets = packets.choose_bucket_count(spark, int(n_tokens.sum()))

    # Give the most frequent words the smallest token ids, which compress best.
    is_rare = greatest(*_MODEL_COLUMNS) <= _find_rare_count_threshold(vocabulary)
    frequent_words = (
        vocabulary.where(~is_rare).toArrow().sort_by([("background", "descending")])
    )
    order = np.argsort(frequent_words["key"].to_numpy()).astype(np.int32)
    frequent_vocab = sc.broadcast(
        _FrequentVocabulary(
            frequent_words["key"].to_numpy()[order], order + _UNKNOWN + 1
        )
    )
    first_rare_id = frequent_vocab.value.first_rare
    rare_vocab = _assign_rare_token_ids(
        vocabulary.where(is_rare), first_rare_id, buckets
    )
    release_materialized(word_counts)

    rare_tokens = packets.PackedTable.of(rare_vocab.select("key", "token"), buckets)
    bigram_counts = _count_bigrams(texts, frequent_vocab, rare_tokens)
    discounted_counts = bigram_counts.select("counts").mapInArrow(
        _sum_kept_by_token, _long_columns_ddl("token", *_COUNT_COLUMNS[2:])
    )
    token_counts = materialize(
        rare_vocab.unionByName(discounted_counts, allowMissingColumns=True)
        .groupBy("token")
        .agg(F.max("key").alias("key"), *_sums(_COUNT_COLUMNS))
    )
    release_materialized(rare_vocab)
    contexts = (
        token_counts.where(col("token") < first_rare_id)
        .select("token", *_COUNT_COLUMNS[2:])
        .toArrow()
    )
    frequent_counts = np.zeros((len(_COUNT_COLUMNS), first_rare_id), np.int64)
    frequent_counts[:2] = np.column_stack(
        [
            n_texts,
            n_words - n_in_vocab,
            _columns_to_matrix(frequent_words, _MODEL_COLUMNS),
        ]
    )
    frequent_counts[2:, contexts["token"].to_numpy()] = _columns_to_matrix(
        contexts, _COUNT_COLUMNS[2:]
    )

    rare_df = token_counts.where(col("token") >= first_rare_id)
    costs = rare_df.mapInArrow(
        partial(_compute_word_costs, formula),
        _long_columns_ddl("key", "token", *_MODEL_COLUMNS),
    )
    rare_words = packets.PackedTable.of(costs, buckets).stored()
    # At most 2 / `common_share` bigrams reach these counts.
    min_common_counts = np.maximum(2.0, n_tokens * common_share)[:, None]
    compute_gains = partial(
        _compute_bigram_gains, formula, sc.broadcast(frequent_counts), min_common_counts
    )
    rare_counts = packets.PackedTable.of(
        rare_df.select("token", *_COUNT_COLUMNS), buckets
    )
    gains = materialize(
        rare_counts.look_up(
            bigram_counts, compute_gains, f"{packets.BUCKET_SCHEMA}, common binary"
        )
    )
    release_materialized(token_counts)
    release_materialized(bigram_counts)

    common_gains = packets.unpack_all(gains.select("common").toArrow()["common"], 3)
    return MatchedModels(
        frequent_vocab,
        sc.broadcast(
            _BroadcastModel(
                formula.costs(frequent_counts), common_gains[0], common_gains[1:]
            )
        ),
        rare_words,
        packets.PackedTable(gains.drop("common"), buckets, len(_MODEL_COLUMNS)),
    )
