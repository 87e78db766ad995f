"""User word lists and the base dictionary, represented as DataFrames."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    max_by,
    split,
    when,
)

from faultsift.operators.partitioning import materialize
from faultsift.sources import model_folders, tables
from faultsift.sources.word_lists import read_word_lists, write_word_lists

log = logging.getLogger(__name__)

STOP = "stop"
DICTIONARY = "dictionary"
SYNONYM = "synonym"
WHITELIST = "whitelist"
ENGLISH = "english"
SURNAME = "surname"

USER_LISTS = (STOP, DICTIONARY, SYNONYM, WHITELIST)
ALL_LISTS = (*USER_LISTS, ENGLISH, SURNAME)


def _in_lexicons(*names: str) -> Column:
    return col("lexicon").isin(*names)


@dataclass(frozen=True)
class Lexicon:
    """The word lists and base dictionary used for text preprocessing.

    Attributes:
        lines: The word lists as (line_no, lexicon, line). Lines are matched verbatim, so an
            uppercase entry never matches the lowercased text. The lists are `stop` (words and
            phrases to drop), `dictionary` (terms that must not be split), `synonym` (term, space,
            replacement), `whitelist` (single characters to keep), `surname` (characters that start
            a name) and `english` (English stop words, removed last).
        base: The base dictionary as (term, tag, frequency).
        is_learned: Whether `base` holds words and counts learned from a corpus. If so, texts are
            segmented by maximum likelihood instead of by longest match.
    """

    lines: DataFrame
    base: DataFrame
    is_learned: bool = False

    @classmethod
    def of_lines(cls, lines: DataFrame) -> Lexicon:
        """Create a lexicon with an empty base dictionary."""
        return cls(
            lines,
            tables.from_rows(lines.sparkSession, [], tables.SCHEMAS["base_lexicon"]),
        )

    def save(self, path: str) -> None:
        """Save the word lists and the base dictionary to a new directory."""
        settings = {"is_learned": self.is_learned}
        model_folders.write_model(
            path, "lexicon", settings, lines=self.lines, base=self.base
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Lexicon:
        """Load a lexicon written by `save`."""
        settings, saved_tables = model_folders.read_model(spark, path, "lexicon")
        return cls(**saved_tables, **settings)

    def without(self, *names: str) -> Lexicon:
        """Return a copy of the lexicon that excludes the named lists."""
        return replace(self, lines=self.lines.where(~_in_lexicons(*names)))

    def parsed_lines(self, *names: str) -> DataFrame:
        """Parse the non-empty lines of the named lists into `term` and `replacement`.

        A synonym line is split on its first space; if it has none, its term is null. In every other
        list the whole line is the term.
        """
        line = col("line")
        parts = when(_in_lexicons(SYNONYM) & line.contains(" "), split(line, " ", 2))
        return self.lines.where(_in_lexicons(*names) & (line != "")).withColumns(
            {
                "term": when(_in_lexicons(SYNONYM), parts[0]).otherwise(line),
                "replacement": parts[1],
            }
        )

    def definitions(self, *names: str) -> DataFrame:
        """Return the parsed lines that have a non-null term."""
        return self.parsed_lines(*names).where(col("term").isNotNull())

    def terms(self, *names: str) -> DataFrame:
        """Return the distinct terms of each named list as (lexicon, term, n_lines)."""
        definitions_df = self.definitions(*names)
        return definitions_df.groupBy("lexicon", "term").agg(
            count("*").alias("n_lines")
        )

    def synonyms(self) -> DataFrame:
        """Return synonyms as (term, replacement, n_lines), using each term's last definition."""
        return (
            self.definitions(SYNONYM)
            .groupBy("term")
            .agg(
                max_by("replacement", "line_no").alias("replacement"),
                count("*").alias("n_lines"),
            )
        )

    def english_words(self) -> DataFrame:
        """Return the lowercased English stop words in column `term`. May contain duplicates."""
        return self.lines.where(_in_lexicons(ENGLISH)).select(
            lower("line").alias("term")
        )

    def malformed_lines(self) -> DataFrame:
        """Return the synonym lines that are missing the space separator, as (line_no, line)."""
        return (
            self.parsed_lines(SYNONYM)
            .where(col("term").isNull())
            .select("line_no", "line")
        )

    def report_malformed_lines(self) -> None:
        """Log a warning for each malformed line."""
        for line_no, line in self.malformed_lines().toLocalIterator():
            log.warning(
                "Synonym line %d has no space and is ignored: %r", line_no, line
            )

    def user_dictionary(self) -> DataFrame:
        """Return the terms the segmenter prefers, with the base dictionary tag each one overrides.

        Stop list entries are included so that a stop phrase becomes one token and can be dropped.
        """
        user_terms_df = (
            self.definitions(DICTIONARY, STOP)
            .groupBy("term")
            .agg(
                bool_or(_in_lexicons(DICTIONARY)).alias("in_dictionary"),
                bool_or(_in_lexicons(STOP)).alias("is_stop"),
            )
        )
        return user_terms_df.join(
            self.base.select("term", col("tag").alias("base_tag")), "term", "left"
        )

    def entries(self) -> DataFrame:
        """Merge the word lists and the base dictionary into one row of attributes per term."""
        word_lists_df = self.definitions(*USER_LISTS, SURNAME).drop("line")
        base_df = self.base.select("term", "tag", "frequency", lit("").alias("lexicon"))
        return (
            word_lists_df.unionByName(base_df, allowMissingColumns=True)
            .where(col("term") != "")
            .groupBy("term")
            .agg(
                bool_or(_in_lexicons(DICTIONARY, STOP)).alias("preferred"),
                bool_or(_in_lexicons(STOP)).alias("stop"),
                bool_or(_in_lexicons(WHITELIST)).alias("whitelisted"),
                bool_or(_in_lexicons(SURNAME)).alias("surname"),
                max_by(
                    "replacement", when(_in_lexicons(SYNONYM), col("line_no"))
                ).alias(SYNONYM),
                max_by("tag", "frequency").alias("tag"),
                F.sum("frequency").alias("frequency"),
            )
        )

    def audit(self) -> DataFrame:
        """Validate the user lists and return one (line_no, problem, lexicon, line) row per problem.

        `no_space`: a synonym line has no separator. `upper_case`: the term can never match.
        `superseded`: a later line has the same term. `stopped`: the term is dropped as a stop word
        first. `too_short`: the synonym's term is dropped by the length filter first. `chained`: the
        replacement has a synonym of its own, which will not be applied.
        """
        lines_df = self.parsed_lines(*USER_LISTS)
        last_lines = (
            self.definitions(*USER_LISTS).groupBy("term").pivot("lexicon", USER_LISTS)
        )
        last_lines = last_lines.agg(F.max("line_no"))
        synonym_terms_df = self.synonyms().select(col("term").alias("next_term"))
        term = col("term")
        replacement = col("replacement")
        last_line_no = coalesce(
            *[when(_in_lexicons(name), col(name)) for name in USER_LISTS]
        )
        checks = {
            "no_space": term.isNull(),
            "upper_case": lower(term) != term,
            "superseded": col("line_no") < last_line_no,
            "stopped": ~_in_lexicons(STOP) & col(STOP).isNotNull(),
            "too_short": _in_lexicons(SYNONYM)
            & (length(term) < 2)
            & col(WHITELIST).isNull(),
            "chained": (replacement != term) & col("next_term").isNotNull(),
        }
        problems = array_compact(
            array(*[when(condition, name) for name, condition in checks.items()])
        )
        return (
            lines_df.join(last_lines, "term", "left")
            .join(synonym_terms_df, replacement == col("next_term"), "left")
            .select("line_no", explode(problems).alias("problem"), "lexicon", "line")
        )


@dataclass(frozen=True)
class WordListFiles:
    """Locations of the word list text files and the base dictionary table.

    Without an `english` file, Spark's default English stop words are used. Without a `base` table,
    Han text not covered by the user lists is split into single characters, unless a job learns the
    vocabulary.
    """

    stop: str
    dictionary: str
    synonym: str
    whitelist: str
    english: str | None = None
    surname: str | None = None
    base: str | DataFrame | None = None

    @classmethod
    def export(cls, lexicon: Lexicon, output_dir: str) -> WordListFiles:
        """Write each of a lexicon's word lists to its own text file in a new directory."""
        paths = write_word_lists(lexicon.lines, ALL_LISTS, output_dir)
        return cls(**paths, base=lexicon.base)

    def load(self, spark: SparkSession) -> Lexicon:
        """Snapshot the files and log malformed lines. Later file edits do not affect the job."""
        paths = {name: getattr(self, name) for name in ALL_LISTS}
        lines_df = read_word_lists(
            spark, {name: path for name, path in paths.items() if path is not None}
        )
        if self.english is None:
            stop_words = StopWordsRemover.loadDefaultStopWords("english")
            default_rows = [
                (line_no, ENGLISH, word)
                for line_no, word in enumerate(stop_words, start=1)
            ]
            lines_df = lines_df.union(
                tables.from_rows(spark, default_rows, tables.SCHEMAS["lexicon_lines"])
            )
        lexicon = Lexicon.of_lines(materialize(lines_df))
        if self.base is not None:
            lexicon = replace(lexicon, base=tables.read_table(spark, self.base))
            tables.require_columns(lexicon.base, "term", "tag", "frequency")
        lexicon.report_malformed_lines()
        return lexicon
