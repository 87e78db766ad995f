"""Quality filters: heuristic text statistics and a likelihood ratio against trusted text.

The ratio compares two multinomials over hashed unigrams and bigrams, one fitted on trusted
documents and one on the raw corpus (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). It is normalised by the number of n-grams and compared with a fixed threshold,
so filtering is deterministic. Everything is a column expression, and scoring needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from faultsift.llm.frames import let, with_struct_fields
from faultsift.llm.words import WORD, text_or_empty, words

SYMBOL = r"[#*$%&|<>]"

# Log ratios are stored as fixed-point integers (millionths), so their sums are exact.
_FIXED_POINT_SCALE = 1_000_000


def _hash_tokens(tokens: Column) -> Column:
    return transform(tokens, lambda word: xxhash64(word))


def _extend_ngram_hash(ngram: Column, word: Column) -> Column:
    """Combine the hashes of an n-gram and the next word into the hash of the (n+1)-gram."""
    return shiftrightunsigned(ngram, 21).bitwiseXOR(word)


def _zip_with_offset(
    left: Column, right: Column, offset: int, combine: Callable[..., Column]
) -> Column:
    """Apply `combine` to `left[i]` and `right[i + offset]` wherever the latter exists."""
    count = greatest(size(right) - offset, lit(0))
    return zip_with(F.slice(left, 1, count), F.slice(right, offset + 1, count), combine)


def _count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _find_duplicate_candidates(hashes: Column) -> Column:
    """Return the indices of hashes whose low 31 bits collide, or none if all hashes are unique."""
    low_bits_mask = (1 << 31) - 1

    def pack_hash_and_index(hash_value: Column, index: Column) -> Column:
        return shiftleft(hash_value.bitwiseAND(low_bits_mask), 31) + index

    def pair_if_colliding(first: Column, second: Column) -> Column:
        return when(first.bitwiseXOR(second) <= low_bits_mask, array(first, second))

    sorted_entries = sort_array(transform(hashes, pack_hash_and_index))
    collisions = array_compact(
        let(
            sorted_entries,
            lambda entries: _zip_with_offset(entries, entries, 1, pair_if_colliding),
        )
    )
    indices = transform(
        flatten(collisions), lambda entry: entry.bitwiseAND(low_bits_mask)
    )
    all_unique = size(array_distinct(hashes)) == size(hashes)
    return when(all_unique, array()).otherwise(array_distinct(indices))


def _count_repeated_words(tokens: Column, trigram_hashes: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes duplicate trigrams adjacent, which keeps the cost at O(n log n) for long texts.
    Trigrams are sorted by hash first, and only the few candidates are sorted again by their text.
    """

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            before, after = (
                get(sorted_trigrams, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == before) | (entry["window"] == after)

        starts = F.filter(sorted_trigrams, is_duplicate)["start"]
        spans = transform(starts, lambda start: array(start, start + 1, start + 2))
        return size(array_distinct(flatten(spans)))

    def build_trigram(start: Column) -> Column:
        trigram = concat_ws(" ", *(tokens[start + offset] for offset in range(3)))
        return struct(trigram.alias("window"), start.alias("start"))

    return let(
        sort_array(
            transform(let(trigram_hashes, _find_duplicate_candidates), build_trigram)
        ),
        count_covered_words,
    )


@dataclass(frozen=True)
class LikelihoodRatio:
    """Weights per hash bucket: ln(target probability / raw probability), in millionths."""

    weights: tuple[int, ...]

    def per_ngram(self, ngrams: Column) -> Column:
        """Return the mean log ratio of an array of n-gram hashes, or 0 if it is empty."""
        # One string that is constant-folded into an array is far cheaper to send than many literals.
        weights = split(lit(",".join(map(str, self.weights))), ",").cast("array<long>")

        def add_weight(acc: Column, ngram: Column) -> Column:
            return acc + weights[ngram.bitwiseAND(len(self.weights) - 1)]

        total = aggregate(ngrams, lit(0).cast("long"), add_weight)
        return total / greatest(size(ngrams), lit(1)) / _FIXED_POINT_SCALE


def fit_likelihood_ratio(
    target: DataFrame,
    raw: DataFrame,
    *,
    text_column: str = "text",
    buckets: int = 65_536,
    prior: float = 30.0,
) -> LikelihoodRatio:
    """Fit the likelihood ratio from the hashed n-gram counts of the target and raw corpora.

    Counts are aggregated map-side, so at most `buckets` rows are shuffled per task and collected
    per corpus. Rows are not deduplicated. If either corpus has no words, all log ratios are 0.

    Args:
        prior: Smoothing pseudocount added to every bucket of both corpora, after the raw counts
            are scaled to the target's total. It keeps the log ratio of sparse buckets near 0.
    """
    if buckets < 1 or buckets.bit_count() > 1 or prior <= 0:
        raise ValueError("buckets must be a power of two, and prior must be positive")

    def count_ngrams(corpus: DataFrame) -> list[int]:
        hashes, word = col("hashes"), col("word")
        bigrams = arrays_zip(hashes, F.slice(hashes, 2, size(hashes)))
        ngrams = (
            corpus.select(_hash_tokens(words(text_column)).alias("hashes"))
            .select(inline_outer(bigrams).alias("word", "next"))
            .select(
                stack(lit(2), word, _extend_ngram_hash(word, col("next"))).alias(
                    "ngram"
                )
            )
        )
        bucket_counts = dict(
            ngrams.groupBy(col("ngram").bitwiseAND(buckets - 1)).count().collect()
        )
        return [bucket_counts.get(bucket, 0) for bucket in range(buckets)]

    target_counts = count_ngrams(target)
    raw_counts = count_ngrams(raw)
    if not any(raw_counts):
        return LikelihoodRatio((0,) * buckets)
    scale = sum(target_counts) / sum(raw_counts)
    ratios = (
        (n_target + prior) / (n_raw * scale + prior)
        for n_target, n_raw in zip(target_counts, raw_counts)
    )
    return LikelihoodRatio(
        tuple(round(math.log(ratio) * _FIXED_POINT_SCALE) for ratio in ratios)
    )


def evaluate_quality(
    documents: DataFrame,
    ratio: LikelihoodRatio,
    *,
    text_column: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_log_ratio: float = -0.08,
) -> DataFrame:
    """Add quality metrics and filter flags. Rows are evaluated independently and none is dropped.

    Added columns:
        n_words, word_chars: The number of words, and the number of code points in them.
        n_symbols: The number of characters in the set `#*$%&|<>`.
        n_dup_lines: The number of non-blank lines that duplicate an earlier line.
        n_repeat_words: The number of words in repeated trigrams, including the first occurrence.
        log_ratio: The mean log likelihood ratio per n-gram; higher is more like the target.
        base_failed: Whether the text has too few words or too many repeated words.
        kept: Not `base_failed`, and `log_ratio` is at least `min_log_ratio`. When the raw corpus
            is mostly clean, good text scores about 0, so the default threshold is just below 0.

    Null or empty text has counts and a log ratio of 0, and so fails the minimum length check.
    """
    text = text_or_empty(text_column)

    def compute_metrics(tokens: Column, hashes: Column, bigrams: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(
                tokens, _zip_with_offset(bigrams, hashes, 2, _extend_ngram_hash)
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            let(concat(hashes, bigrams), ratio.per_ngram).alias("log_ratio"),
        )

    def bind_bigrams(tokens: Column, hashes: Column) -> Column:
        return let(
            _zip_with_offset(hashes, hashes, 1, _extend_ngram_hash),
            partial(compute_metrics, tokens, hashes),
        )

    metrics = let(
        words(text),
        lambda tokens: let(_hash_tokens(tokens), partial(bind_bigrams, tokens)),
    )
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        with_struct_fields(documents, metrics)
        .withColumn("base_failed", (col("n_words") < min_words) | too_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("log_ratio") >= min_log_ratio))
    )
