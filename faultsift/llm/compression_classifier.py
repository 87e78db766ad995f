"""Classify text quality by comparing compressed sizes under two dictionaries.

One zstandard dictionary is trained on good text and one on bad. A text's advantage is its
compressed size with the bad dictionary minus that with the good one, divided by its raw size. Platt
scaling converts the advantage to a probability (Platt, "Probabilistic Outputs for Support Vector
Machines", 1999). No tokenizer is involved, so this works for any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import TypeVar

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    exp,
    explode_outer,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from faultsift.functions.draws import is_sampled
from faultsift.llm.words import text_bytes
from faultsift.session import ship_package

# Compress in short blocks: in long ones, back-references into the text outweigh any dictionary.
_BLOCK_BYTES = 768
_COMPRESSION_LEVEL = 3
# Approximate ratio of training data size to dictionary size, following zstandard's guidance.
_TEXT_PER_DICTIONARY_BYTE = 128
# Smoothing: each text is scored as if it had this many extra bytes at the prior advantage.
_PRIOR_BYTES = 128
_NEWTON_STEPS = 50

Numbers = TypeVar("Numbers", Column, np.ndarray)


def _split_into_blocks(text: bytes) -> list[bytes]:
    """Split the entire text into blocks of near-equal length."""
    n_blocks = -(-len(text) // _BLOCK_BYTES)
    return [
        text[len(text) * i // n_blocks : len(text) * (i + 1) // n_blocks]
        for i in range(n_blocks)
    ]


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstd_dict,
        write_dict_id=False,
        write_content_size=False,
    )


@dataclass(frozen=True)
class CompressionClassifier:
    """A model made of two dictionaries, a prior advantage (`usual`) and Platt scaling parameters."""

    good: bytes
    bad: bytes
    usual: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def saving(self, text: Column) -> Column:
        """Return the bytes saved by compressing binary text with the good dictionary vs. the bad."""

        def compute_savings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compress_good = _create_compressor(self.good).compress
            compress_bad = _create_compressor(self.bad).compress

            def count_bytes_saved(text: bytes) -> int:
                return sum(
                    len(compress_bad(block)) - len(compress_good(block))
                    for block in _split_into_blocks(text)
                )

            for batch in batches:
                yield pa.array(
                    [count_bytes_saved(text.as_py()) for text in batch], pa.int64()
                )

        return arrow_udf(compute_savings, "long")(text)

    def advantage(self, bytes_saved: Numbers, n_bytes: Numbers) -> Numbers:
        """Return the saving per byte, smoothed toward the prior because short texts are noisy."""
        return (bytes_saved + self.usual * _PRIOR_BYTES) / (n_bytes + _PRIOR_BYTES)

    def transform(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `advantage`, `score` (probability of good quality) and `predicted` (1 if >= 0.5).

        Each row is scored independently on its full text, without a shuffle. Null or empty text
        gets the prior advantage and the corresponding score; length filtering is a separate step.
        """
        ship_package(documents.sparkSession)
        text = text_bytes(text_column)
        margin = col("advantage") * self.slope + self.intercept
        return (
            documents.withColumn(
                "advantage", self.advantage(self.saving(text), length(text))
            )
            .withColumn("score", 1 / (1 + exp(-margin)))
            .withColumn("predicted", (col("score") >= 0.5).cast("int"))
        )


def _build_dictionary(texts_df: DataFrame, dictionary_bytes: int) -> bytes:
    """Train a dictionary on a bounded number of blocks, sampled evenly across documents."""
    n_blocks = ceil(length("text") / _BLOCK_BYTES).cast("int")
    exploded_df = texts_df.where(n_blocks > 0).withColumn(
        "number", explode_outer(sequence(lit(0), n_blocks - 1))
    )
    block_hash = pmod(xxhash64("draw", "number"), lit(1 << 30))
    sampled_df = (
        exploded_df.select(
            (block_hash * n_blocks).alias("turn"),
            substring("text", col("number") * _BLOCK_BYTES + 1, _BLOCK_BYTES).alias(
                "block"
            ),
        )
        .orderBy("turn", "block")
        .limit(dictionary_bytes * _TEXT_PER_DICTIONARY_BYTE // _BLOCK_BYTES)
    )
    blocks = sampled_df.toArrow()["block"].to_pylist()
    if sum(map(len, blocks)) <= max(dictionary_bytes, 16 * _BLOCK_BYTES):
        # Too little data to train on, so use the raw text as the dictionary.
        return b"".join(blocks)
    return zstandard.train_dictionary(
        dictionary_bytes, blocks, k=200, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _fit_logistic_curve(
    advantages: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method.

    Label smoothing keeps both finite on perfectly separable data.
    """
    n_good, n_bad = labels.sum(), (1 - labels).sum()
    targets = np.where(labels == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    features = np.column_stack([advantages, np.ones(len(labels))])
    params = np.zeros(2)
    ridge = 1e-6

    def compute_loss(trial_params: np.ndarray) -> float:
        margins = features @ trial_params
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + ridge * trial_params @ trial_params / 2

    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ params / 2)) / 2
        hessian = (features.T * probs * (1 - probs)) @ features + ridge * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (probs - targets) + ridge * params)
        while compute_loss(params - step) > compute_loss(params):
            step /= 2
        params -= step
    return float(params[0]), float(params[1])


def fit_compression_classifier(
    sample_df: DataFrame,
    *,
    dictionary_bytes: int = 32_768,
    calibration_share: float = 0.4,
) -> CompressionClassifier:
    """Fit a classifier on the output of `sample_labelled_documents`, where label 1 means good.

    Calibration uses texts held out from both dictionaries, because their training texts compress
    unusually well. If either label has no text for its dictionary, no comparison is possible and
    all texts get the same score: roughly the fraction of good texts, or 0.5 without any labels.
    """
    ship_package(sample_df.sparkSession)
    is_calibration = is_sampled(col("text"), "calibration", calibration_share)
    good_dict, bad_dict = (
        _build_dictionary(
            sample_df.where(~is_calibration & (col("label") == label)), dictionary_bytes
        )
        for label in (1, 0)
    )
    model = (
        CompressionClassifier(good_dict, bad_dict)
        if good_dict and bad_dict
        else CompressionClassifier(b"", b"")
    )
    calibration_df = sample_df.where(is_calibration).select(
        model.saving(col("text")), length("text"), "label"
    )
    savings, sizes, labels = (
        np.array(sorted(calibration_df.collect()), float).reshape(-1, 3).T
    )
    if len(labels):
        model = replace(model, usual=float(np.median(savings / np.maximum(sizes, 1))))
    slope, intercept = _fit_logistic_curve(model.advantage(savings, sizes), labels)
    return replace(model, slope=slope, intercept=intercept)
