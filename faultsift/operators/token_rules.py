"""Filtering and synonym replacement rules for segmented terms.

The rules run as Arrow column operations in the same task as segmentation. Returning every term to
Spark as a struct, only to filter it there, would cost more than the segmentation itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faultsift.operators import arrays

# Part-of-speech tags that carry no information about a fault: punctuation, place, person, time,
# pronoun, auxiliary, interjection, modal particle and onomatopoeia.
DROPPED_TAGS = ("w", "ns", "nr", "t", "r", "u", "e", "y", "o")

# Possible outcomes for a term, in order of rule precedence.
OUTCOMES = ("part_of_speech", "stop_word", "too_short", "replaced", "kept")

# Characters trimmed from both ends of a term: control characters and the space.
_TRIM_CHARS = "".join(map(chr, range(0x21)))


class TokenRuleResults(NamedTuple):
    """Per-term results: the index into `OUTCOMES`, the stripped form and the output word."""

    outcomes: np.ndarray
    stripped: pa.DictionaryArray
    words: pa.DictionaryArray
    lower_words: pa.DictionaryArray

    @property
    def passed(self) -> np.ndarray:
        """Boolean mask of the terms that pass every filter."""
        return self.outcomes >= OUTCOMES.index("replaced")


class TokenRules:
    """Stop-word, whitelist and synonym rules built from rows of `Lexicon.entries`."""

    def __init__(self, entries: pa.Table):
        self._stop_words = entries["term"].filter(entries["stop"]).combine_chunks()
        self._whitelist = (
            entries["term"].filter(entries["whitelisted"]).combine_chunks()
        )
        synonyms = entries.select(["term", "synonym"]).drop_null()
        self._replaced, self._replacements = (
            c.combine_chunks() for c in synonyms.columns
        )
        # Terms come from lowercased text, so only a synonym can reintroduce uppercase letters.
        lowercased = [
            replacement.lower() for replacement in self._replacements.to_pylist()
        ]
        self._lower_replacements = pa.array(lowercased, pa.string())

    def judge(
        self, terms: pa.Array, tags: pa.Array, dropped_tags: Sequence[str]
    ) -> TokenRuleResults:
        """Apply the rules once per distinct term. Synonyms are not filtered or replaced again."""
        encoded = terms.dictionary_encode()
        stripped = pc.ascii_trim(encoded.dictionary, _TRIM_CHARS)
        synonym_indices = pc.index_in(stripped, value_set=self._replaced)
        is_short = pc.utf8_length(stripped).to_numpy() < 2
        rule_masks = {
            "stop_word": arrays.positions_in(encoded.dictionary, self._stop_words) >= 0,
            "too_short": is_short
            & (arrays.positions_in(stripped, self._whitelist) < 0),
            "replaced": synonym_indices.is_valid().to_numpy(zero_copy_only=False),
        }
        outcome_by_term = np.select(
            list(rule_masks.values()),
            list(map(OUTCOMES.index, rule_masks)),
            OUTCOMES.index("kept"),
        )
        outcomes = outcome_by_term[encoded.indices.to_numpy()]
        has_dropped_tag = (
            arrays.positions_in(tags, pa.array(dropped_tags, pa.string())) >= 0
        )
        outcomes[has_dropped_tag] = OUTCOMES.index("part_of_speech")
        forms = (
            stripped,
            pc.coalesce(self._replacements.take(synonym_indices), stripped),
            pc.coalesce(self._lower_replacements.take(synonym_indices), stripped),
        )
        encoded_forms = (
            pa.DictionaryArray.from_arrays(encoded.indices, form) for form in forms
        )
        return TokenRuleResults(outcomes, *encoded_forms)
