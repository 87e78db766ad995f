"""Detect toxic documents and their offending sentences using only document-level labels.

A document is a bag of sentences and is toxic if any sentence is. Each sentence is scored from its
cue features, and the document score is their noisy-or, 1 - Π(1 - score) (Maron and Lozano-Pérez, "A
Framework for Multiple-Instance Learning", 1997). One insult therefore counts as much in a long text
as in a short one, and any number of harmless sentences leaves the score unchanged.

Cues are lowercased words and their prefixes of three to eight bytes, which generalize to inflected
forms. Scores are computed as hazards, -ln(1 - score), because hazards are additive under noisy-or.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, sqrt

from faultsift.llm.frames import with_struct_fields
from faultsift.llm.words import (
    distinct,
    find_in_sorted,
    split_batches,
    slice_by_bytes,
    text_bytes,
)
from faultsift.operators import arrays
from faultsift.session import ship_package

# A sentence includes its closing punctuation and any trailing whitespace.
_SENTENCE = re.compile(r"(?=.)[^.!?\n。！？]*[.!?。！？\s]*", re.DOTALL)
_STEM_BYTES = range(3, 9)
# Lowest UTF-8 lead byte of scripts written without spaces, where any character may start a word.
_MIN_CJK_LEAD_BYTE = 0xE3
_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 18

_SUB_BATCH_BYTES = 1 << 20
_EM_STEPS = 400
_RESULT_SCHEMA = (
    "struct<score:double,predicted:int,"
    "offending:array<struct<start:long,stop:long,score:double,sentence:string>>>"
)


def _hash_to_slots(cues: np.ndarray) -> np.ndarray:
    return (cues.view(np.uint64) * _HASH_MULTIPLIER >> (64 - _SLOT_BITS)).view(np.int64)


def _hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    return 0.0 - np.expm1(-hazards)


class _Sentences:
    """A batch of texts split into sentences. Text i spans `offsets[i]` to `offsets[i + 1]`."""

    def __init__(self, texts: pa.Array):
        sentence_lists = [
            _SENTENCE.findall(text.decode(errors="replace"))
            for text in texts.to_pylist()
        ]
        self.offsets = arrays.lengths_to_offsets(
            [len(sentences) for sentences in sentence_lists]
        )
        self.owners = arrays.owners(self.offsets)
        self.texts = pa.array(list(chain.from_iterable(sentence_lists)), pa.string())

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (sentence indices, feature codes) for each stem length, then for whole words.

        A stem is encoded as its bytes, a word as a hash of its length and first and last 8 bytes.
        """
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(self.texts), r"[^\pL\pM\pN ]+", " "
        )
        padded = pc.binary_join_element_wise("", normalized, " ")
        byte_offsets = arrays.lengths_to_offsets(pc.binary_length(padded).to_numpy())
        content = np.full(byte_offsets[-1] + 8, ord(" "), np.uint8)
        content[: byte_offsets[-1]] = np.frombuffer(
            padded.buffers()[2] or b"", np.uint8, byte_offsets[-1]
        )
        byte_windows = np.ndarray(byte_offsets[-1], "<u8", content, strides=1)

        is_space = content == ord(" ")
        starts = (
            np.flatnonzero(
                is_space[:-1] & ~is_space[1:] | (content[1:] >= _MIN_CJK_LEAD_BYTE)
            )
            + 1
        )
        space_idx = np.flatnonzero(is_space)
        stops = space_idx[space_idx.searchsorted(starts)]
        sentence_idx = arrays.owners(starts.searchsorted(byte_offsets))
        lengths = stops - starts
        prefixes = byte_windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        for length in _STEM_BYTES:
            long_enough = np.flatnonzero(lengths >= length)
            yield sentence_idx[long_enough], (
                prefixes[long_enough] & _PREFIX_MASKS[length]
            ).view(np.int64)
        suffixes = byte_windows[np.maximum(stops - 8, 0)] * (lengths > 8)
        yield sentence_idx, (
            (prefixes * _HASH_MULTIPLIER + suffixes) * _HASH_MULTIPLIER
        ).view(np.int64) + lengths

    def hits(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) matches against the sorted `cues`."""
        may_be_cue = np.zeros(1 << _SLOT_BITS, bool)
        may_be_cue[_hash_to_slots(cues)] = True
        pairs = []
        for sentence_idx, codes in self.features():
            candidates = np.flatnonzero(may_be_cue[_hash_to_slots(codes)])
            cue_idx = find_in_sorted(cues, codes[candidates])
            pairs.append((sentence_idx[candidates] * len(cues) + cue_idx)[cue_idx >= 0])
        return np.divmod(distinct(np.concatenate(pairs)), max(len(cues), 1))


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-or model in which a sentence's hazard is the sum of the `weights` of its `cues`.

    `leak` is the baseline hazard of a document. It accounts for labels that no sentence explains.
    """

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        sentences = _Sentences(texts)
        doc_idx, (sentence_idx, cue_idx) = sentences.owners, sentences.hits(self.cues)
        hazards = np.bincount(sentence_idx, self.weights[cue_idx], len(doc_idx))
        leaks = self.leak * (np.diff(sentences.offsets) > 0)
        doc_scores = _hazard_to_probability(
            leaks + np.bincount(doc_idx, hazards, len(texts))
        )
        sentence_scores = _hazard_to_probability(hazards)

        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, doc_idx, sentence_scores)
        offending_idx = np.flatnonzero(
            (doc_scores >= 0.5)[doc_idx] & (sentence_scores > max_scores[doc_idx] / 2)
        )
        char_offsets = arrays.lengths_to_offsets(
            pc.utf8_length(sentences.texts).to_numpy()
        )
        doc_starts = char_offsets[sentences.offsets[doc_idx[offending_idx]]]
        offending = arrays.pack_structs(
            offending_idx.searchsorted(sentences.offsets),
            start=char_offsets[offending_idx] - doc_starts,
            stop=char_offsets[offending_idx + 1] - doc_starts,
            score=sentence_scores[offending_idx],
            sentence=sentences.texts.take(offending_idx),
        )
        fields = [doc_scores, (doc_scores >= 0.5).astype(np.int32), offending]
        return pa.StructArray.from_arrays(fields, ["score", "predicted", "offending"])

    def transform(
        self, documents_df: DataFrame, text_column: str = "text"
    ) -> DataFrame:
        """Add `score`, `predicted` (1 if the score is at least 0.5) and the `offending` sentences.

        A sentence of a toxic document is offending if it scores over half that document's highest
        sentence score. Each has a `score` and zero-based `start` and `stop` offsets in code points.
        Rows are scored independently on their full text, without a shuffle. A null or empty text
        scores 0.
        """
        ship_package(documents_df.sparkSession)

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from (
                    self._judge(texts[rows])
                    for rows in slice_by_bytes(texts, _SUB_BATCH_BYTES)
                )

        # Marked nondeterministic only so that a downstream filter does not evaluate the UDF twice.
        score_udf = arrow_udf(score_batches, _RESULT_SCHEMA).asNondeterministic()
        return with_struct_fields(documents_df, score_udf(text_bytes(text_column)))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the documents that contain each feature, and how many of those are toxic."""
    for batch in split_batches(batches, 2 * _SUB_BATCH_BYTES):
        sentences = _Sentences(batch["text"])
        sentence_idx, codes = map(np.concatenate, zip(*sentences.features()))
        codes = pa.array(codes).dictionary_encode()
        pairs = (
            codes.indices.to_numpy().astype(np.int64) * len(batch)
            + sentences.owners[sentence_idx]
        )
        feature_idx, doc_idx = np.divmod(distinct(pairs), len(batch))
        toxic_counts = np.bincount(
            feature_idx, batch["label"].to_numpy()[doc_idx]
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "cue": codes.dictionary,
                "texts": np.bincount(feature_idx),
                "toxic": toxic_counts,
            }
        )


def _select_cue_features(sample_df: DataFrame, max_cues: int) -> np.ndarray:
    """Select the top features by the Wilson lower bound on their documents' toxicity rate."""
    base_rate = sample_df.agg(avg("label")).first()[0] or 0.0
    n_docs, n_toxic = col("texts"), col("toxic")
    lower_bound = (
        n_toxic + 2 - 2 * sqrt(n_toxic * (n_docs - n_toxic) / n_docs + 1)
    ) / (n_docs + 4)
    top_features_df = (
        sample_df.mapInArrow(_count_features, "cue long, texts long, toxic long")
        .groupBy("cue")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .where((n_toxic >= 2) & (2 * n_toxic > n_docs) & (lower_bound > base_rate))
        .orderBy(lower_bound.desc(), "cue")
        .limit(max_cues)
    )
    return np.sort(top_features_df.toArrow()["cue"].to_numpy())


def _build_feature_bags(
    cues: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce each document to its cues and the number of its sentences that contain each one."""
    for batch in split_batches(batches, _SUB_BATCH_BYTES):
        sentences = _Sentences(batch["text"])
        sentence_idx, doc_cues = sentences.hits(cues)
        pairs, counts = np.unique(
            sentences.owners[sentence_idx] << 32 | doc_cues, return_counts=True
        )
        offsets = pairs.searchsorted(np.arange(len(batch) + 1) << 32)
        doc_cues = arrays.pack_structs(
            offsets, cue=pairs.astype("i4"), sentences=counts.astype("i4")
        )
        yield batch.select(["draw", "label"]).append_column("held", doc_cues)


def _maximise_likelihood(
    bags: pa.Table, cues: np.ndarray, min_blame: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and the leak to the bag labels by expectation maximisation (EM).

    Each step splits the responsibility for a toxic document among its sentences' cues and the leak.
    A cue's new weight is its total responsibility, minus a sparsity penalty, divided by the smoothed
    count of sentences that contain it.
    """
    offsets, doc_cues = arrays.unpack_lists(bags["held"])
    doc_idx = arrays.owners(offsets)
    labels = bags["label"].to_numpy()
    cue_idx, counts = (field.to_numpy() for field in doc_cues.flatten())
    exposure = np.bincount(cue_idx, counts, len(cues)) + 1

    # Initialize longer cues higher, so the longest of any that always co-occur survives pruning.
    weights = 0.01 * (1 + np.log1p(np.abs(cues.astype(float))))
    leak = 0.01
    for penalty in np.linspace(0, min_blame, _EM_STEPS):
        hazards = leak + np.bincount(doc_idx, weights[cue_idx] * counts, len(labels))
        label_ratios = labels / _hazard_to_probability(hazards)
        responsibility = weights * np.bincount(
            cue_idx, label_ratios[doc_idx] * counts, len(cues)
        )
        weights = np.maximum(responsibility - penalty, 0) / exposure
        leak = (leak * label_ratios.sum() + 0.1) / (len(labels) + 10)
    return weights, float(leak)


def fit_toxicity(
    sample_df: DataFrame, *, max_cues: int = 4096, min_blame: float = 0.5
) -> ToxicityModel:
    """Fit a toxicity model on the output of `sample_labelled_documents`, where 1 means toxic.

    Executors count the features and reduce each text to its cues; only that summary of the bounded
    sample is collected to the driver. Unless both classes occur, no cues are selected and the model
    always predicts the class that does occur, or 0 if there are no labels.

    Args:
        max_cues: The maximum number of features in the model.
        min_blame: Cues responsible for fewer than this many toxic documents are pruned as noise.
    """
    if max_cues < 1 or min_blame < 0:
        raise ValueError(
            "max_cues must be positive, and min_blame must not be negative"
        )
    ship_package(sample_df.sparkSession)
    sample_df = sample_df.where(F.length("text") > 0)
    cues = _select_cue_features(sample_df, max_cues)
    bags_df = sample_df.mapInArrow(
        partial(_build_feature_bags, cues),
        "draw double, label int, held array<struct<cue:int,sentences:int>>",
    )
    weights, leak = _maximise_likelihood(
        bags_df.toArrow().sort_by("draw"), cues, min_blame
    )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], leak)
