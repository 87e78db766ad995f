"""Statistical word segmentation using frequencies learned from the corpus.

Longest match produces `ABC|D` even when `AB|CD` is far more likely, and misses out-of-vocabulary
words. This segmenter also matches user terms first, but splits the remaining text into its most
probable words. It is fitted on deduplicated texts, so that duplicates do not inflate the counts, in
three steps that each consist of a scan and an aggregation:

1. Segment the corpus using the dictionary's frequencies, and collect the unmatched Han runs and the
   names inferred by rule.
2. Accept as new words the n-grams of those runs that occur in many distinct contexts (accessor
   variety; Feng et al., 2004), excluding compounds of two such n-grams.
3. Segment the corpus again with the new words, and add each term's count to its frequency.

New words are tagged `nr` if they are short and begin with a surname, otherwise `nw`.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count_distinct,
    explode,
    explode_outer,
    get,
    least,
    left,
    lit,
    regexp_extract_all,
    sequence,
    size,
    substr,
    substring,
    when,
)

from faultsift.functions.cleaning import clean_text
from faultsift.operators import arrays
from faultsift.operators.lexicon import Lexicon
from faultsift.operators.partitioning import materialize
from faultsift.operators.segmentation import (
    NAME,
    SegmentationBatch,
    DictionaryIndex,
    Segmenter,
    Terms,
)
from faultsift.operators.sequences import Matches

MAX_WORD_LENGTH = 6
MIN_VARIETY = 3

# Pseudo-counts for an out-of-vocabulary atom and for each character of an unseen name. With these
# values, an unseen name scores higher than unmatched characters but lower than a known word.
_UNSEEN_FREQUENCY = 0.5
_NAME_CHARACTER_FREQUENCY = 2.0


class _WeightedDictionary(DictionaryIndex):
    """A dictionary index in which each word's cost is its negative log probability."""

    def __init__(self, total_frequency: float, entries: pa.Table):
        super().__init__(entries)
        self.costs = np.log(
            total_frequency
            / np.maximum(entries["frequency"].fill_null(1).to_numpy(), 1)
        )
        self.atom_cost = math.log(total_frequency / _UNSEEN_FREQUENCY)
        self.name_character_cost = math.log(total_frequency / _NAME_CHARACTER_FREQUENCY)


def _select_min_cost_spans(
    num_chars: int, spans: Matches, gains: np.ndarray
) -> Matches:
    """Select non-overlapping spans with the maximum total gain (weighted interval scheduling).

    Spans are grouped into disjoint clusters. Dynamic programming solves all clusters at once, with
    one iteration per span in the largest cluster.
    """
    order = np.argsort(spans.ends, kind="stable")
    spans = spans.where(order)
    gains = gains[order]
    indices = np.arange(len(order))
    num_preceding = np.bincount(spans.ends, minlength=num_chars + 1).cumsum()[
        spans.starts
    ]
    is_cluster_start = np.minimum.accumulate(num_preceding[::-1])[::-1] == indices
    is_cluster_end = np.roll(is_cluster_start, -1)
    # best[i + 1] is the maximum gain from a cluster's spans up to i; best[0] is the empty base case.
    prev_if_skipped = np.where(is_cluster_start, 0, indices)
    prev_if_taken = np.where(
        num_preceding > np.maximum.accumulate(indices * is_cluster_start),
        num_preceding,
        0,
    )
    best = np.zeros(len(order) + 1)
    idx = indices[is_cluster_start]
    while len(idx):
        best[idx + 1] = np.maximum(
            best[prev_if_skipped[idx]], best[prev_if_taken[idx]] + gains[idx]
        )
        idx = idx[~is_cluster_end[idx]] + 1

    improves_gain = best[1:] > best[prev_if_skipped]
    backpointers = np.where(improves_gain, prev_if_taken, prev_if_skipped) - 1
    visited = np.zeros(len(order), bool)
    idx = indices[is_cluster_end]
    while len(idx):
        visited[idx] = True
        idx = backpointers[idx][backpointers[idx] >= 0]
    return spans.where(visited & improves_gain)


def cut_by_likelihood(dictionary: _WeightedDictionary, texts: pa.Array) -> Terms:
    """Segment a batch of texts by maximizing the product of word probabilities."""
    batch = SegmentationBatch(texts, dictionary)
    matches = batch.matches()
    batch.take_preferred(matches)
    words = batch.still_free(matches.where(dictionary.tags[matches.entries] >= 0))
    names = batch.still_free(batch.possible_names(matches))
    spans = Matches(*map(np.concatenate, zip(words, names)))
    atom_cumsum = batch.opens.cumsum()
    atom_counts = atom_cumsum[spans.ends] - atom_cumsum[spans.starts]
    costs = atom_counts * dictionary.name_character_cost
    costs[: len(words.entries)] = dictionary.costs[words.entries]
    # Round to integers so sums are exact and ties do not depend on a text's position in the batch.
    gains = np.rint((atom_counts * dictionary.atom_cost - costs) * 2**20)
    selected = _select_min_cost_spans(batch.size, spans, gains)
    batch.take(selected, np.append(dictionary.tags, NAME)[selected.entries])
    batch.join_amounts()
    return batch.terms()


def likelihood_segmenter(entries_df: DataFrame) -> Segmenter:
    """Create a maximum-likelihood segmenter from the `frequency` column of `Lexicon.entries`."""
    total_frequency = entries_df.agg(F.sum("frequency")).first()[0] or 1
    return Segmenter(
        entries_df,
        partial(_WeightedDictionary, float(total_frequency)),
        cut_by_likelihood,
    )


def discover_words(runs_df: DataFrame, min_variety: int = MIN_VARIETY) -> DataFrame:
    """Discover words in the `run` column and return them as (term, frequency, variety).

    An n-gram's accessor variety is the minimum of its distinct left and right neighbor counts. Each
    occurrence at a run boundary counts as a distinct neighbor, since a known word ends there.
    """
    run = col("run")
    start = col("start")
    length = col("length")
    ngrams_df = (
        runs_df.groupBy(run)
        .count()
        .select(regexp_extract_all(run, lit("."), 0).alias("run"), "count")
        .withColumn("start", explode(sequence(lit(0), size(run) - 2)))
        .withColumn("length", explode(sequence(lit(2), lit(MAX_WORD_LENGTH))))
        .where(start + length <= size(run))
        .select(
            array_join(F.slice(run, start + 1, length), "").alias("term"),
            get(run, start - 1).alias("left"),
            get(run, start + length).alias("right"),
            "count",
        )
    )
    varieties = [
        count_distinct(side) + F.sum(col(side).isNull().cast("int") * col("count"))
        for side in ("left", "right")
    ]
    candidates_df = materialize(
        ngrams_df.groupBy("term")
        .agg(F.sum("count").alias("frequency"), least(*varieties).alias("variety"))
        .where(col("variety") >= min_variety)
    )
    term, split_pos = col("term"), col("at")
    compounds_df = (
        candidates_df.where(F.length(term) >= 4)
        .withColumn("at", explode(sequence(lit(2), F.length(term) - 2)))
        .select(
            term,
            left(term, split_pos).alias("head"),
            substr(term, split_pos + 1).alias("tail"),
        )
        .join(candidates_df.select(term.alias("head")), "head")
        .join(candidates_df.select(term.alias("tail")), "tail")
    )
    return candidates_df.join(compounds_df, "term", "left_anti")


def _extract_listed_terms(terms: Terms) -> pa.Array:
    return arrays.filter_lists(terms.offsets, terms.term, terms.listed)


def _extract_candidate_runs(terms: Terms) -> pa.Array:
    """Return each text's unknown runs (see `extract_unknown_runs`) and names inferred by rule."""
    is_unknown, is_name = (
        pc.equal(terms.tag, tag).to_numpy(zero_copy_only=False) for tag in ("x", "nr")
    )
    continues_run = np.zeros(len(is_unknown) + 1, bool)
    continues_run[1:-1] = is_unknown[1:] & is_unknown[:-1]
    continues_run[terms.offsets] = False
    in_run = continues_run[:-1] | continues_run[1:] | (is_name & ~terms.listed)
    is_run_start = in_run & ~continues_run[:-1]
    runs = arrays.pack_lists(
        np.flatnonzero(np.append(is_run_start[in_run], True)), terms.term.filter(in_run)
    )
    return arrays.pack_lists(
        arrays.lengths_to_offsets(is_run_start)[terms.offsets], pc.binary_join(runs, "")
    )


def learn_lexicon(
    df: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    min_variety: int = MIN_VARIETY,
) -> Lexicon:
    """Learn a lexicon from a text column, following the steps in the module docstring.

    The returned lexicon's general dictionary includes the corpus counts and flags discovered words
    with `is_new`.
    """
    cleaned_df = materialize(
        df.select(clean_text(col(text_col)).alias("cleaned")).distinct()
    )

    def segment_corpus(
        entries_df: DataFrame, extract_fn: Callable[[Terms], pa.Array]
    ) -> DataFrame:
        return likelihood_segmenter(entries_df).pick(
            cleaned_df, col("cleaned"), "picked", extract_fn
        )

    known_df = materialize(lexicon.entries())
    frequency = col("frequency")
    runs_df = segment_corpus(known_df, _extract_candidate_runs).select(
        explode(array_distinct("picked")).alias("run")
    )
    surnames_df = known_df.where("surname").select(col("term").alias("initial"))
    is_name = col("initial").isNotNull() & (F.length("term") <= 3)
    discovered_df = (
        discover_words(runs_df, min_variety)
        .join(surnames_df, substring("term", 1, 1) == col("initial"), "left")
        .select("term", when(is_name, "nr").otherwise("nw").alias("guess"), "variety")
    )
    extended_df = materialize(
        known_df.join(discovered_df, "term", "full")
        .fillna(False)
        .withColumns(
            {
                "is_new": col("guess").isNotNull() & col("tag").isNull(),
                "tag": coalesce("tag", "guess"),
                "frequency": coalesce(frequency, "variety"),
            }
        )
        .drop("guess", "variety")
    )

    # Use explode_outer: with explode, Spark would segment every text again to filter empty arrays.
    matched_df = segment_corpus(extended_df, _extract_listed_terms).select(
        explode_outer("picked").alias("term")
    )
    counts_df = matched_df.groupBy("term").count()
    count = coalesce("count", lit(0))
    is_new = col("is_new")
    base_df = (
        extended_df.join(counts_df, "term", "left")
        .where(col("tag").isNotNull() & (~is_new | (count >= min_variety)))
        .withColumn("frequency", when(is_new, count).otherwise(frequency + count))
        .select("term", "tag", "frequency", "is_new")
    )
    return replace(lexicon, base=materialize(base_df), is_learned=True)


def create_segmenter(lexicon: Lexicon) -> Segmenter:
    """Return a statistical segmenter for a learned lexicon, otherwise a longest-match segmenter."""
    return (likelihood_segmenter if lexicon.is_learned else Segmenter)(
        lexicon.entries()
    )
