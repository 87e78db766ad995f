"""Cut unspaced Chinese and mixed-script text into tagged terms.

Text is made of atoms: a number, a run of non-Han letters, or any other single character. A term
starts and ends where atoms do, so the stop word `the` cannot cut `thereon`. In order of priority:

1. leftmost-longest matches of the user's dictionary and stop lines, tagged `user`;
2. in the gaps, leftmost-longest matches of the general dictionary, with their own tags;
3. a leftover surname with the two, else one, leftover Han characters after it, tagged `nr`;
4. a leftover number with the measure word (`q`) after it, tagged `mq`;
5. single atoms: numbers `m`, letter runs `en`, Han characters `x`, all else `w`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    concat,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructType,
)

from faultsift.functions.tokens import ngrams
from faultsift.operators import arrays
from faultsift.operators.lookup import Lookup
from faultsift.operators.sequences import Matches, SequenceIndex
from faultsift.operators.token_rules import (
    DROPPED_TAGS,
    OUTCOMES,
    TokenRules,
    TokenRuleResults,
)

# `start` counts characters from 1. `listed` is true for a dictionary match, and false for a term
# that a rule made. `stripped` and `outcome` come from the token rules.
TERMS_TYPE = ArrayType(
    StructType()
    .add("term", StringType())
    .add("tag", StringType())
    .add("start", IntegerType())
    .add("listed", BooleanType())
    .add("stripped", StringType())
    .add("outcome", StringType())
)

# The tags that the segmenter gives out itself. The first four are also the kinds of characters.
BUILTIN_TAGS = ("w", "m", "en", "x", "user", "nr", "q", "mq")
OTHER, DIGIT, LETTER, HAN, USER, NAME, MEASURE, AMOUNT = range(len(BUILTIN_TAGS))

_CHAR_TYPE_PATTERN = regex.compile(r"([0-9])|([^\P{L}\p{Script=Han}])|(\p{Script=Han})")


@cache
def _get_char_type(code: int) -> int:
    match = _CHAR_TYPE_PATTERN.match(chr(code))
    return match.lastindex if match else OTHER


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, str]:
    """The texts end to end: where each starts, their code points and their concatenation."""
    joined = "".join(texts.to_numpy(zero_copy_only=False))
    offsets = arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    return offsets, np.frombuffer(joined.encode("utf-32-le"), np.int32), joined


def _select_leftmost_longest(spans: Matches) -> Matches:
    """Choose spans that do not overlap: the longest at each start, from left to right."""
    longest = np.full(spans.starts.max(initial=0) + 1, -1)
    np.maximum.at(longest, spans.starts, np.arange(len(spans.starts)))
    spans = spans.where(longest[longest >= 0])
    # Chosen are the spans that no earlier one reaches into, and the first span after a chosen one.
    chosen = np.ones(len(spans.starts) + 1, bool)
    chosen[1:-1] = spans.starts[1:] >= np.maximum.accumulate(spans.ends)[:-1]
    latest = np.flatnonzero(chosen[:-1] & ~chosen[1:])
    while len(latest):
        following = np.searchsorted(spans.starts, spans.ends[latest])
        latest = following[~chosen[following]]
        chosen[latest] = True
    return spans.where(chosen[:-1])


class DictionaryIndex:
    """Rows of `Lexicon.entries` in searchable form."""

    def __init__(self, entries: pa.Table):
        self.index = SequenceIndex(
            *_to_code_points(entries["term"].combine_chunks())[:2]
        )
        tags = entries["tag"].combine_chunks()
        self.tag_names = pa.concat_arrays(
            [pa.array(BUILTIN_TAGS, tags.type), tags.drop_null()]
        ).unique()
        self.tags = arrays.positions_in(tags, self.tag_names)
        self.preferred = entries["preferred"].to_numpy()
        self.surname = entries["surname"].to_numpy()
        self.rules = TokenRules(entries)


class Terms(NamedTuple):
    """A batch's terms end to end; those of text i lie between `offsets[i]` and `offsets[i + 1]`."""

    offsets: np.ndarray
    term: pa.Array
    tag: pa.Array
    start: np.ndarray
    listed: np.ndarray


class SegmentationBatch:
    """A batch of texts, laid end to end, whose atoms are being joined into terms."""

    def __init__(self, texts: pa.Array, dictionary: DictionaryIndex):
        self._dictionary = dictionary
        self._offsets, self._codes, self._text = _to_code_points(texts)
        self.size = len(self._codes)
        self._limits = self._offsets[1:].repeat(np.diff(self._offsets))

        kind_by_code = np.bincount(self._codes).astype(np.int32)
        used = np.flatnonzero(kind_by_code)
        kind_by_code[used] = [_get_char_type(code) for code in used.tolist()]
        self._kinds = kind_by_code[self._codes]

        # For each character: whether a term starts at it, that term's tag, and whether it is taken.
        self.opens = np.ones(self.size + 1, bool)
        self._tags = self._kinds.copy()
        self._taken = np.zeros(self.size, bool)
        self._listed = np.zeros(self.size, bool)
        self._form_atoms()

    def _form_atoms(self) -> None:
        kinds = self._kinds
        runs_on = (kinds[1:] == kinds[:-1]) & (
            (kinds[1:] == DIGIT) | (kinds[1:] == LETTER)
        )
        self.opens[1:-1] = ~runs_on
        self.opens[self._offsets] = True
        edges = np.flatnonzero(self.opens)
        at = np.flatnonzero(self._codes[edges[1:-2]] == ord("."))
        numbers = Matches(edges[at], edges[at + 3], at)
        is_decimal = (kinds[edges[at]] == DIGIT) & (kinds[edges[at + 2]] == DIGIT)
        self._join(
            _select_leftmost_longest(self._inside_a_text(numbers.where(is_decimal))),
            DIGIT,
        )

    def _inside_a_text(self, spans: Matches) -> Matches:
        return spans.where(spans.ends <= self._limits[spans.starts])

    def _join(self, spans: Matches, tags: np.ndarray | int) -> np.ndarray:
        covered = arrays.concat_ranges(spans.starts, spans.ends - spans.starts)
        self.opens[covered] = False
        self.opens[spans.starts] = True
        self._tags[spans.starts] = tags
        return covered

    def matches(self) -> Matches:
        """Every dictionary entry that starts and ends where atoms do."""
        starts = np.flatnonzero(self.opens[:-1])
        found = self._dictionary.index.find(self._codes, starts, self._limits)
        return found.where(self.opens[found.ends])

    def possible_names(self, matches: Matches) -> Matches:
        """Every Han surname with one or two Han characters after it. They have no entry (-1)."""
        is_surname = self._dictionary.surname[matches.entries]
        surnames = matches.starts[is_surname & (matches.ends == matches.starts + 1)]
        starts = np.tile(surnames, 2)
        ends = np.concatenate([surnames + 2, surnames + 3])
        names = self._inside_a_text(Matches(starts, ends, np.full(len(starts), -1)))
        han = self._kinds == HAN
        return names.where(
            han[names.starts] & han[names.starts + 1] & han[names.ends - 1]
        )

    def still_free(self, spans: Matches) -> Matches:
        """The spans that overlap no term taken so far."""
        taken_before = arrays.lengths_to_offsets(self._taken)
        return spans.where(taken_before[spans.starts] == taken_before[spans.ends])

    def take(self, spans: Matches, tags: np.ndarray | int) -> None:
        """Make terms of spans that do not overlap."""
        self._taken[self._join(spans, tags)] = True
        self._listed[spans.starts] = spans.entries >= 0

    def take_preferred(self, matches: Matches) -> None:
        """Make terms of the leftmost-longest matches of the user's dictionary and stop lines."""
        preferred = matches.where(self._dictionary.preferred[matches.entries])
        self.take(_select_leftmost_longest(preferred), USER)

    def join_amounts(self) -> None:
        """Join each leftover number with a measure word directly after it."""
        edges = np.flatnonzero(self.opens)
        tags = self._tags[edges[:-1]]
        at = np.flatnonzero(
            (tags[:-1] == DIGIT) & (tags[1:] == MEASURE) & ~self._taken[edges[:-2]]
        )
        self._join(self._inside_a_text(Matches(edges[at], edges[at + 2], at)), AMOUNT)

    def terms(self) -> Terms:
        """The terms as they stand."""
        starts = np.flatnonzero(self.opens[:-1])
        offsets = np.searchsorted(starts, self._offsets)
        content = np.frombuffer(self._text.encode(), np.uint8)
        first_bytes = np.flatnonzero(content & 0xC0 != 0x80)
        byte_offsets = np.append(first_bytes[starts], len(content))
        return Terms(
            offsets,
            term=arrays.pack_binary(byte_offsets, content).view(pa.string()),
            tag=self._dictionary.tag_names.take(self._tags[starts]),
            start=(starts - self._offsets[:-1].repeat(np.diff(offsets)) + 1).astype(
                np.int32
            ),
            listed=self._listed[starts],
        )


def cut_by_longest_match(dictionary: DictionaryIndex, texts: pa.Array) -> Terms:
    """Segment a batch of texts by the rules at the top of this module."""
    cutting = SegmentationBatch(texts, dictionary)
    matches = cutting.matches()
    cutting.take_preferred(matches)
    general = matches.where(dictionary.tags[matches.entries] >= 0)
    general = _select_leftmost_longest(cutting.still_free(general))
    cutting.take(general, dictionary.tags[general.entries])
    cutting.take(
        _select_leftmost_longest(cutting.still_free(cutting.possible_names(matches))),
        NAME,
    )
    cutting.join_amounts()
    return cutting.terms()


def extract_unknown_runs(terms: Column) -> Column:
    """The longest runs of two or more adjacent terms tagged `x`: Han text that nothing matched."""
    # Line breaks can serve as marks, because no term tagged x holds one.
    marked = F.transform(
        terms,
        lambda t: when(t["tag"] == "x", concat(t["term"], lit("\r"))).otherwise("\n"),
    )
    runs = regexp_extract_all(array_join(marked, ""), lit(r"(?:[^\r\n]++\r){2,}+"), 0)
    return F.transform(runs, lambda run: replace(run, lit("\r")))


def spellings(terms: Terms) -> pa.Array:
    """Each text's terms as plain strings."""
    return arrays.pack_lists(terms.offsets, terms.term)


def _possible_openings(text: Column) -> Column:
    """The first two characters of every term that the text could hold."""
    characters = regexp_extract_all(text, lit("(?s)."), 0)
    return array_union(characters, ngrams(characters, 2, separator=""))


def _to_tagged_terms(terms: Terms, verdicts: TokenRuleResults) -> pa.Array:
    return arrays.pack_structs(
        **terms._asdict(),
        stripped=verdicts.stripped.dictionary_decode(),
        outcome=pa.array(OUTCOMES).take(verdicts.outcomes),
    )


def _to_joined_words(terms: Terms, verdicts: TokenRuleResults) -> pa.Array:
    offsets = arrays.lengths_to_offsets(verdicts.passed)[terms.offsets]
    words = verdicts.words.filter(verdicts.passed).dictionary_decode()
    return pc.binary_join(arrays.pack_lists(offsets, words), " ")


def _to_split_words(terms: Terms, verdicts: TokenRuleResults) -> pa.Array:
    words = _to_joined_words(terms, verdicts._replace(words=verdicts.lower_words))
    offsets, pieces = arrays.unpack_lists(pc.ascii_split_whitespace(words))
    return arrays.filter_lists(offsets, pieces, pc.binary_length(pieces).to_numpy() > 0)


# The forms that a segmented text can take, each with its type and the function that builds it.
_OUTPUT_FORMATS = {
    "terms": (TERMS_TYPE, _to_tagged_terms),
    "words": (StringType(), _to_joined_words),
    "pieces": (ArrayType(StringType()), _to_split_words),
}


class Segmenter:
    """Segments a column of cleaned text, which is never null, by the rows of `Lexicon.entries`."""

    def __init__(
        self,
        entries: DataFrame,
        prepare: Callable[[pa.Table], DictionaryIndex] = DictionaryIndex,
        cut: Callable[[DictionaryIndex, pa.Array], Terms] = cut_by_longest_match,
    ):
        self._lookup = Lookup(entries, substring("term", 1, 2), prepare)
        self._cut = cut

    def pick(
        self,
        frame: DataFrame,
        cleaned: Column,
        output: str,
        choose: Callable[[Terms], pa.Array],
    ) -> DataFrame:
        """Add the list of strings that `choose` makes of each text's terms, in the cutting task."""
        cut = self._cut

        def pick_terms(dictionary: DictionaryIndex, texts: pa.Array) -> pa.Array:
            return choose(cut(dictionary, texts))

        return self._lookup.add_column(
            frame,
            output,
            ArrayType(StringType()),
            pick_terms,
            cleaned,
            _possible_openings,
        )

    def transform(
        self,
        frame: DataFrame,
        cleaned: Column,
        output: str = "terms",
        form: str = "terms",
        dropped_tags: Sequence[str] = DROPPED_TAGS,
    ) -> DataFrame:
        """Add the segmented text in one of three forms.

        `terms`: all the terms, as `TERMS_TYPE`; end to end they equal the text.
        `words`: what the token rules make of the terms, joined by spaces.
        `pieces`: those words in lower case, split on ASCII white space.
        """
        cut, (data_type, build) = self._cut, _OUTPUT_FORMATS[form]

        def segment(dictionary: DictionaryIndex, texts: pa.Array) -> pa.Array:
            terms = cut(dictionary, texts)
            return build(
                terms, dictionary.rules.judge(terms.term, terms.tag, dropped_tags)
            )

        return self._lookup.add_column(
            frame, output, data_type, segment, cleaned, _possible_openings
        )
