"""Tokenize a text column for feature extraction.

Provides three tokenizers for different kinds of text. Each appends a column and preserves all rows
and other columns, so the input needs no join key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, coalesce, col
from pyspark.sql.types import ArrayType, StringType

from faultsift.functions.cleaning import CLEANING_RULES, CleaningRule, clean_text
from faultsift.functions.tokens import plain_tokens, split_words, remove_words
from faultsift.operators import arrays
from faultsift.operators.lexicon import Lexicon
from faultsift.operators.lookup import Lookup, get_broadcast_limit, collect_if_small
from faultsift.operators.segmentation import spellings
from faultsift.operators.statistical_segmentation import create_segmenter
from faultsift.operators.token_rules import DROPPED_TAGS

# Maximum number of words to inline in the query plan as literals.
_MAX_LITERAL_WORDS = 2_000


class Tokenizer(Protocol):
    """Interface for tokenizers that add a non-null array column `tokens`."""

    def with_tokens(self, df: DataFrame, text_col: str = "text") -> DataFrame: ...


class PlainTokenizer:
    """Cleans space-delimited text and extracts numbers and letter runs, without a lexicon."""

    def with_tokens(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the `tokens` column."""
        return df.withColumn("tokens", plain_tokens(col(text_col)))


def _build_word_array(entries: pa.Table) -> pa.Array:
    return entries["term"].combine_chunks()


def _drop_words(words: pa.Array, token_lists: pa.Array) -> pa.Array:
    offsets, tokens = arrays.unpack_lists(token_lists)
    return arrays.filter_lists(offsets, tokens, arrays.positions_in(tokens, words) < 0)


class _FunctionWordFilter:
    """Adds `tokens` by removing the words in the `english` list from an array of raw tokens."""

    def __init__(self, lexicon: Lexicon):
        self._words = lexicon.english_words()
        self._lookup = Lookup(self._words, col("term"), _build_word_array)

    @cached_property
    def _literal(self) -> set[str] | None:
        limit = min(_MAX_LITERAL_WORDS, get_broadcast_limit(self._words.sparkSession))
        words = collect_if_small(self._words, limit)
        return None if words is None else set(words["term"].to_pylist())

    def drop_in_batches(self, df: DataFrame, raw_tokens: Column) -> DataFrame:
        """Filter the output of a batch UDF. Spark chains both UDFs into one Python call."""
        return self._lookup.add_column(
            df,
            "tokens",
            ArrayType(StringType()),
            _drop_words,
            raw_tokens,
            array_distinct,
        )

    def drop_by_expression(self, df: DataFrame, raw_tokens: Column) -> DataFrame:
        """Filter tokens in the JVM, falling back to a batch UDF if the word list is too large."""
        if self._literal is None:
            return self.drop_in_batches(df, raw_tokens)
        return df.withColumn("tokens", remove_words(raw_tokens, self._literal))


class WhitespaceTokenizer:
    """Splits text on whitespace and removes function words."""

    def __init__(self, lexicon: Lexicon):
        self._function_words = _FunctionWordFilter(lexicon)

    def with_tokens(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the `tokens` column."""
        return self._function_words.drop_by_expression(df, split_words(col(text_col)))


class Preprocessor:
    """Cleans, segments and filters raw Chinese and mixed-script text, and applies synonyms.

    Args:
        lexicon: The word lists and the general dictionary, either supplied or learned.
        cleaning_rules: The patterns to remove, applied in order.
        dropped_tags: The part-of-speech tags to filter out.
        null_text: The replacement value for null text.
    """

    def __init__(
        self,
        lexicon: Lexicon,
        cleaning_rules: Sequence[CleaningRule] = CLEANING_RULES,
        dropped_tags: Sequence[str] = DROPPED_TAGS,
        null_text: str = "",
    ):
        self.lexicon = lexicon
        self._segmenter = create_segmenter(lexicon)
        self._function_words = _FunctionWordFilter(lexicon)
        self._cleaning_rules = cleaning_rules
        self._dropped_tags = dropped_tags
        self._null_text = null_text

    def _cleaned(self, text_col: str) -> Column:
        return clean_text(col(text_col), self._cleaning_rules, self._null_text)

    def _segment(
        self, df: DataFrame, text_col: str, output_col: str, output_format: str
    ) -> DataFrame:
        cleaned = self._cleaned(text_col)
        return self._segmenter.transform(
            df, cleaned, output_col, output_format, self._dropped_tags
        )

    def with_spellings(
        self, df: DataFrame, text_col: str = "text", output_col: str = "terms"
    ) -> DataFrame:
        """Add all terms of the cleaned text as plain strings."""
        return self._segmenter.pick(df, self._cleaned(text_col), output_col, spellings)

    def with_terms(
        self, df: DataFrame, text_col: str = "text", output_col: str = "terms"
    ) -> DataFrame:
        """Add all tagged terms of the cleaned text."""
        return self._segment(df, text_col, output_col, "terms")

    def with_words(
        self, df: DataFrame, text_col: str = "text", output_col: str = "words"
    ) -> DataFrame:
        """Add the terms that pass the token rules, joined by spaces."""
        return self._segment(df, text_col, output_col, "words")

    def with_tokens(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `tokens`: the words, lowercased and split on whitespace, excluding function words."""
        segmented_df = self._segment(df, text_col, "tokens", "pieces")
        return self._function_words.drop_in_batches(segmented_df, col("tokens"))


def ensure_tokens_computed_once(df: DataFrame) -> DataFrame:
    """Avoid recomputing `tokens` in a plan that both featurizes and retains the column.

    Spark chains a batch UDF with its upstream UDF and re-evaluates the upstream one for any other
    consumer. Inserting an expression between them, even a no-op, prevents the chaining.
    """
    return df.withColumn("tokens", coalesce("tokens", array()))


def create_tokenizer(lexicon: Lexicon | None) -> Tokenizer:
    """Return a `Preprocessor` if a lexicon is given, otherwise a `PlainTokenizer`."""
    return Preprocessor(lexicon) if lexicon else PlainTokenizer()
