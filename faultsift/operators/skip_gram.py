"""Train word vectors on tokenized text using skip-gram with negative sampling.

Texts are partitioned into chunks of bounded size. Each step joins a subset of the chunks with the
vectors of their words, trains those chunks in parallel and averages the results per word. The model
remains a DataFrame throughout, so the vocabulary size is not limited by memory.

MLlib's Word2Vec is not used because it holds the full model in every process, and tasks on the same
executor race to update it. With multiple partitions, its results vary even with a fixed seed.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from faultsift.functions import draws
from faultsift.operators import arrays
from faultsift.operators.partitioning import materialize, release_materialized
from faultsift.operators.word_vectors import WordVectors
from faultsift.session import ship_package
from faultsift.sources import storage

# Number of consecutive tokens per mini-batch, and of the negative samples they share (Ji et al.,
# "Parallelizing Word2Vec in Shared and Distributed Memory", 2016).
_BATCH_SIZE = 64

_SAMPLING_BLOCK_SIZE = 1 << 16


@dataclass(frozen=True)
class SkipGramSettings:
    """Hyperparameters for skip-gram training.

    Attributes:
        size: The vector dimension.
        window: The maximum number of context tokens on each side.
        min_count: The minimum number of occurrences for a token to get a vector.
        learning_rate: The initial learning rate, which decays linearly to 0.
        passes: The number of training epochs.
        sentence_length: The maximum number of tokens per sentence. Longer texts are split.
        negatives: The number of negative samples per context word.
        partitions: The number of chunks trained in parallel. Higher values are faster but reduce
            quality on a small corpus.
        chunk_tokens: The approximate maximum number of tokens per chunk.
        seed: The random seed for text ordering and all sampling.
    """

    size: int = 64
    window: int = 5
    min_count: int = 10
    learning_rate: float = 0.025
    passes: int = 1
    sentence_length: int = 1000
    negatives: int = 5
    partitions: int = 4
    chunk_tokens: int = 1_000_000
    seed: int = draws.DEFAULT_SEED

    def __post_init__(self) -> None:
        invalid = [
            name
            for name, value in asdict(self).items()
            if name != "seed" and value <= 0
        ]
        if invalid:
            raise ValueError(
                f"For word vectors, {' and '.join(invalid)} must be positive"
            )


def _apply_clipped_updates(
    vectors: np.ndarray, word_ids: np.ndarray, grads: np.ndarray, directions: np.ndarray
) -> None:
    """Apply each word's summed updates in place, clipped so that frequent words cannot diverge."""
    same_word = (word_ids[:, None] == word_ids).astype(float)
    clip_factors = np.maximum(same_word @ np.abs(grads).sum(axis=1, keepdims=True), 1)
    vectors[word_ids] += same_word @ (grads @ directions) / clip_factors


@dataclass(frozen=True)
class _TrainingStep:
    """A single training step, with zero-based index `number` out of `count` steps."""

    settings: SkipGramSettings
    number: int
    count: int

    def train(self, texts: pa.Table, model: pa.Table) -> pa.Table:
        """Train on one chunk and return each term's updated `weights` and chunk count (`uses`)."""
        if not len(model):
            return model.select(["term", "weights"]).append_column(
                "uses", pa.array([], pa.int64())
            )
        model = model.sort_by("term")
        rng = np.random.default_rng(
            (self.settings.seed, self.number, texts["chunk"][0].as_py())
        )
        word_ids, sentence_ids = self._read(texts, model["term"].combine_chunks(), rng)
        weights = arrays.unpack_matrix(model["weights"]).astype(float)
        model = model.select(["term"])
        arrays.release_memory()

        self._descend(weights, word_ids, sentence_ids, rng)
        packed = arrays.pack_matrix(weights.astype(np.float32))
        return pa.table(
            {"term": model["term"], "weights": packed, "uses": np.bincount(word_ids)}
        )

    def _read(
        self, texts: pa.Table, vocabulary: pa.Array, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Shuffle the texts and return the word and sentence IDs of their in-vocabulary tokens.

        No strings are copied.
        """
        hash_order = texts["draw"].to_numpy().argsort(kind="stable")
        order = rng.permutation(
            hash_order.repeat(texts["copies"].to_numpy()[hash_order])
        )
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(texts["tokens"]).to_numpy()
        )
        word_ids = arrays.positions_in(pc.list_flatten(texts["tokens"]), vocabulary)
        encoded_texts = arrays.filter_lists(offsets, pa.array(word_ids), word_ids >= 0)
        offsets, word_ids = arrays.unpack_lists(encoded_texts.take(order))

        max_length = self.settings.sentence_length
        sentence_counts = -(np.diff(offsets) // -max_length)
        is_sentence_start = np.zeros(len(word_ids), bool)
        positions = (
            arrays.concat_ranges(np.zeros_like(sentence_counts), sentence_counts)
            * max_length
        )
        is_sentence_start[offsets[:-1].repeat(sentence_counts) + positions] = True
        return word_ids.to_numpy(), is_sentence_start.cumsum(dtype=np.int32)

    def _descend(
        self,
        weights: np.ndarray,
        word_ids: np.ndarray,
        sentence_ids: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        settings, (word_vectors, context_vectors) = self.settings, np.hsplit(weights, 2)
        noise_cdf = np.cumsum(np.bincount(word_ids) ** 0.75)
        negative_ids = np.empty(len(word_ids) + _BATCH_SIZE, np.int32)
        for block in np.array_split(
            negative_ids, math.ceil(len(negative_ids) / _SAMPLING_BLOCK_SIZE)
        ):
            block[:] = noise_cdf.searchsorted(rng.random(len(block)) * noise_cdf[-1])
        window_sizes = rng.integers(
            1, settings.window + 1, (len(word_ids), 1), np.int32
        )
        positions = np.arange(len(word_ids), dtype=np.int32)
        for start in range(0, len(word_ids), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            context = slice(
                max(start - settings.window, 0), batch.stop + settings.window
            )
            distances = np.abs(positions[batch, None] - positions[context])
            is_positive = (
                (distances > 0)
                & (distances <= window_sizes[batch])
                & (sentence_ids[batch, None] == sentence_ids[context])
            )
            target_ids = np.concatenate([negative_ids[batch], word_ids[context]])
            inputs = word_vectors[word_ids[batch]]
            targets = context_vectors[target_ids]

            # Most pairs are negative. Without the logit offset, all vectors would drift in the same
            # direction to model that imbalance.
            grads = (
                -(1 + np.tanh((inputs @ targets.T - math.log(settings.negatives)) / 2))
                / 2
            )
            grads[:, :_BATCH_SIZE] *= (
                is_positive.sum(axis=1, keepdims=True)
                * settings.negatives
                / _BATCH_SIZE
            )
            grads[:, _BATCH_SIZE:] = is_positive * (1 + grads[:, _BATCH_SIZE:])
            grads *= settings.learning_rate * (
                1 - (self.number + start / len(word_ids)) / self.count
            )
            _apply_clipped_updates(word_vectors, word_ids[batch], grads, targets)
            _apply_clipped_updates(context_vectors, target_ids, grads.T, inputs)

    def apply(self, texts_df: DataFrame, model_df: DataFrame) -> DataFrame:
        """Train on this step's texts and return the updated model.

        Terms are deduplicated per chunk before the join, which avoids skewed join keys.
        """
        chunk_terms_df = texts_df.select(
            col("chunk").alias("for_chunk"), explode("tokens").alias("term")
        )
        chunk_weights_df = chunk_terms_df.distinct().join(model_df, "term")
        num_partitions = self.settings.partitions
        trained_df = (
            texts_df.repartitionById(num_partitions, "chunk")
            .groupBy("chunk")
            .cogroup(
                chunk_weights_df.repartitionById(num_partitions, "for_chunk").groupBy(
                    "for_chunk"
                )
            )
            .applyInArrow(
                lambda texts, model: self.train(texts, model),
                "term string, weights array<float>, uses bigint",
            )
        )
        weighted_mean = Summarizer.mean(
            array_to_vector("weights"), col("uses").cast("double")
        )
        means_df = trained_df.groupBy("term").agg(
            vector_to_array(weighted_mean, "float32").alias("mean")
        )
        weights = coalesce("mean", "weights").alias("weights")
        return model_df.join(means_df, "term", "left").select(
            "term", "occurrences", weights
        )


def _initial_weights(settings: SkipGramSettings) -> Column:
    """Return a near-zero random word vector followed by a random context vector with norm about 2.

    Nonzero context vectors move words toward their contexts from the first update, even in a small
    corpus.
    """
    size = settings.size

    def init_weight(position: Column) -> Column:
        scale = when(position <= size, 1 / size).otherwise(math.sqrt(48 / size))
        return (
            draws.uniform(struct("term", position), "start", settings.seed) - 0.5
        ) * scale

    return transform(sequence(lit(1), lit(2 * size)), init_weight).cast("array<float>")


def _partition_texts(
    texts_df: DataFrame, num_steps: int, settings: SkipGramSettings
) -> DataFrame:
    """Write the texts to scratch storage by `step` and `chunk`, assigning `copies` round-robin."""
    num_chunks = num_steps * settings.partitions
    chunk_offset = col("turn")
    copies = col("copies")
    chunk_id = (pmod("draw", lit(num_chunks)) + chunk_offset) % num_chunks
    chunked_df = (
        texts_df.withColumn("draw", xxhash64(lit(f"{settings.seed}:texts"), "tokens"))
        .withColumn(
            "turn", explode(sequence(lit(0), least(copies, lit(num_chunks)) - 1))
        )
        .select(
            "tokens",
            "draw",
            ceil((copies - chunk_offset) / num_chunks).alias("copies"),
            floor(chunk_id / num_steps).cast("int").alias("chunk"),
            (chunk_id % num_steps).alias("step"),
        )
    )
    scratch_path = storage.new_scratch_path(texts_df.sparkSession, "chunks")
    chunked_df.hint("rebalance", "step", "chunk").write.partitionBy("step").parquet(
        scratch_path
    )
    return texts_df.sparkSession.read.schema(chunked_df.schema).parquet(scratch_path)


def fit_word_vectors(df: DataFrame, settings: SkipGramSettings) -> WordVectors:
    """Train a vector for each term in `tokens` that occurs at least `min_count` times.

    The result also includes each term's `occurrences` and the settings. It depends only on the
    settings and input rows, not on core count, memory limits, row order or partitioning.
    """
    ship_package(df.sparkSession)
    texts_df = materialize(df.groupBy("tokens").agg(F.count("*").alias("copies")))
    model_df = materialize(
        texts_df.select(explode("tokens").alias("term"), "copies")
        .groupBy("term")
        .agg(F.sum("copies").alias("occurrences"))
        .where(col("occurrences") >= settings.min_count)
        .withColumn("weights", _initial_weights(settings))
    )
    if model_df.isEmpty():
        raise ValueError(f"No token occurs {settings.min_count} times or more")

    num_tokens = texts_df.agg(F.sum(F.size("tokens") * col("copies"))).first()[0]
    num_steps = math.ceil(num_tokens / (settings.partitions * settings.chunk_tokens))
    chunks_df = _partition_texts(
        texts_df.where(F.size("tokens") > 0), num_steps, settings
    )
    release_materialized(texts_df)
    for step_idx in range(num_steps * settings.passes):
        step = _TrainingStep(settings, step_idx, num_steps * settings.passes)
        previous_df = model_df
        model_df = materialize(
            step.apply(
                chunks_df.where(col("step") == step_idx % num_steps), previous_df
            )
        )
        release_materialized(previous_df)
    vector = F.slice("weights", 1, settings.size).alias("vector")
    return WordVectors(
        model_df.select("term", "occurrences", vector), settings.size, asdict(settings)
    )
