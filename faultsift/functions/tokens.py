"""Tokenization and n-grams for text that does not need dictionary-based segmentation."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    concat_ws,
    greatest,
    lit,
    regexp_extract_all,
    size,
    transform,
)

from faultsift.functions.cleaning import clean_text, lower_text

NUMBER = r"[0-9]++(?:\.[0-9]++)?"

# Java regexes define whitespace as U+0009 to U+000D and U+0020.
_NON_WHITESPACE = r"\S+"
_LONG_NUMBER_OR_WORD = r"[a-z[\p{L}&&\P{IsHan}]]{2,}|[0-9]++\.[0-9]++|[0-9]{2,}"


def split_words(text: Column) -> Column:
    """Lowercase the text and split it on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(lower_text(text), lit(_NON_WHITESPACE), 0)


def plain_tokens(text: Column) -> Column:
    """Clean the text and extract numbers and non-Han letter runs of at least two characters."""
    return regexp_extract_all(clean_text(text), lit(_LONG_NUMBER_OR_WORD), 0)


def remove_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words from the tokens, preserving order and duplicates."""
    if not stop_words:
        return tokens
    return F.filter(tokens, lambda token: ~token.isin(*sorted(stop_words)))


def ngrams(tokens: Column, n: int, separator: str = " ") -> Column:
    """Return all n-grams, each joined by `separator`; empty if there are fewer than `n` tokens."""
    if n == 1:
        return tokens
    ngram_count = greatest(size(tokens) - (n - 1), lit(0))
    field_names = [str(offset) for offset in range(n)]
    windows = arrays_zip(
        *(F.slice(tokens, offset + 1, ngram_count) for offset in range(n))
    )
    return transform(
        windows, lambda window: concat_ws(separator, *map(window.getField, field_names))
    )


def contains_ngram(tokens: Column, ngram: Column) -> Column:
    """Return whether the n-gram occurs as a contiguous subsequence of the tokens."""
    padding = lit("")
    return concat_ws(" ", padding, tokens, padding).contains(
        concat_ws(" ", padding, ngram, padding)
    )
