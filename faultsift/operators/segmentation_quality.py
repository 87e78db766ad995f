"""Evaluate a segmenter using whitespace as the ground truth for word boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    lit,
    regexp_count,
    regexp_extract_all,
    repeat,
    size,
    transform,
    try_divide,
    when,
)

from faultsift.functions.cleaning import clean_text
from faultsift.operators.segmentation import Segmenter

_HAN_PATTERN = r"\p{IsHan}"
# Captures a run of Han or non-Han characters, skipping whitespace between two Han runs.
_SCRIPT_RUN_PATTERN = r"(\p{IsHan}++|\P{IsHan}++)(?:[\t-\r ]++(?=\p{IsHan}))?"


def _word_boundary_tags(word: Column) -> Column:
    """Return one tag per character: `B` (begin), `I` (inside), `E` (end) or `S` (single)."""
    length = F.length(word)
    multi_char_tags = concat(lit("B"), repeat(lit("I"), length - 2), lit("E"))
    return when(length == 1, "S").otherwise(multi_char_tags)


def _run_boundary_tags(part: Column) -> Column:
    return when(part.rlike(_HAN_PATTERN), _word_boundary_tags(part)).otherwise(
        repeat(lit("O"), F.length(part))
    )


def _count_correct(terms: Column, true_tags: Column) -> Column:
    """Count the terms that span exactly one ground-truth word.

    Uses native expressions because a UDF would require a second Python worker per task.
    """

    def count_matches(tags: Column) -> Column:
        def is_correct(term: Column) -> Column:
            span_tags = tags.substr(term["start"], F.length(term["term"]))
            return span_tags == _word_boundary_tags(term["term"]).cast("binary")

        return size(F.filter(terms, is_correct))

    # Bind the tags to a lambda variable as binary to avoid rebuilding or rescanning them per term.
    return transform(array(true_tags.cast("binary")), count_matches)[0]


def compare_with_whitespace_segmentation(
    df: DataFrame, segmenter: Segmenter, text_col: str = "text"
) -> DataFrame:
    """Clean each text, remove the whitespace between Han characters, and segment it.

    Adds `terms` and three counts: `n_true` (Han runs in the text before whitespace removal),
    `n_found` (terms containing a Han character) and `n_correct` (terms that exactly span a run).
    """
    script_runs = regexp_extract_all(
        clean_text(col(text_col)), lit(_SCRIPT_RUN_PATTERN), 1
    )
    unspaced_text = array_join("_parts", "")
    segmented_df = segmenter.transform(
        df.withColumn("_parts", script_runs), unspaced_text, "_terms"
    )
    segmented_df = segmented_df.withColumn(
        "_marks", array_join(transform("_parts", _run_boundary_tags), "")
    )
    terms = col("_terms.term")
    return segmented_df.select(
        *df.columns,
        terms.alias("terms"),
        regexp_count("_marks", lit("[BS]")).alias("n_true"),
        size(F.filter(terms, lambda term: term.rlike(_HAN_PATTERN))).alias("n_found"),
        _count_correct(col("_terms"), col("_marks")).alias("n_correct"),
    )


def compute_word_metrics(comparison_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute word `precision`, `recall` and `f1` from `compare_with_whitespace_segmentation`."""
    n_correct, n_found, n_true = (
        F.sum(name) for name in ("n_correct", "n_found", "n_true")
    )
    return comparison_df.groupBy(*group_cols).agg(
        try_divide(n_correct, n_found).alias("precision"),
        try_divide(n_correct, n_true).alias("recall"),
        try_divide(2 * n_correct, n_found + n_true).alias("f1"),
    )
