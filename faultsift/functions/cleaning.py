"""Remove times, dates, counts, URLs and email addresses from raw text.

This is noise removal for classification, not redaction: `mailto:a@b.example` leaves `@b.example`.

The patterns are anchored to the start of a character run (or the end of the previous match) and
use possessive quantifiers to avoid backtracking. They match the same text as their plain greedy
forms, but in linear time and constant stack space, which matters for hex dumps of a hundred
thousand characters.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    when,
)


class CleaningRule(NamedTuple):
    """A regex to remove. Texts that lack `needs`, a character with no case, skip the search."""

    name: str
    pattern: str
    needs: str = ""

    def matches(self, text: Column) -> Column:
        """Count the pattern's matches in the text."""
        count = regexp_count(text, lit(self.pattern))
        return when(text.contains(self.needs), count).otherwise(0)

    def apply(self, text: Column, raw_text: Column) -> Column:
        """Remove the matches from `text`, the result of applying earlier rules to `raw_text`."""
        cleaned = regexp_replace(text, self.pattern, "")
        if not self.needs:
            return cleaned
        return when(raw_text.contains(self.needs), cleaned).otherwise(text)


_RUN_CHAR = "[-—0-9a-z]"
_WORD = "[0-9_a-z]++"
_EMAIL_START = r"(?<![0-9_a-z])(?:(?<![0-9_a-z][-+.])|(?<=\G[-+.]))"
_DOMAIN = rf"{_WORD}(?:-{_WORD})*+\.{_WORD}(?:[-.]{_WORD})*+"

# Noise patterns, in the order they are applied.
CLEANING_RULES = (
    CleaningRule(
        "colon_run",
        rf"{_RUN_CHAR}(?:(?<!{_RUN_CHAR}.)|(?<=\G.)){_RUN_CHAR}*+:++[0-9a-z]++:?",
        ":",
    ),
    CleaningRule("date_count", r"[0-9](?<![0-9].)[0-9]*+[年月日天号次]"),
    CleaningRule("url", r"https?://[a-z0-9./?=_-]++", "/"),
    CleaningRule("email", rf"{_EMAIL_START}{_WORD}(?:[-+.]{_WORD})*+@{_DOMAIN}", "@"),
)


def _cast_to_string(text: Column, null_text: str) -> Column:
    return coalesce(text.cast("string"), lit(null_text))


def lower_text(text: Column) -> Column:
    """Cast a column of any type to a lowercase string, treating null as empty."""
    return lower(_cast_to_string(text, ""))


def clean_text(
    text: Column, rules: Sequence[CleaningRule] = CLEANING_RULES, null_text: str = ""
) -> Column:
    """Lowercase the text, then apply the cleaning rules in order."""
    raw_text = _cast_to_string(text, null_text)
    cleaned = lower(raw_text)
    for rule in rules:
        cleaned = rule.apply(cleaned, raw_text)
    return cleaned
