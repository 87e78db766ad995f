"""Queries that load and validate the word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultsift.operators.lexicon import DICTIONARY, STOP, SYNONYM, WHITELIST, Lexicon
from faultsift.queries.desk import SupportDeskTables
from faultsift.sources.word_lists import read_word_lists, write_word_lists


def _round_trip_lexicon(dataset: SupportDeskTables, *list_names: str) -> Lexicon:
    paths = write_word_lists(dataset.lexicon.lines, list_names, dataset.output)
    return Lexicon(read_word_lists(dataset.spark, paths), dataset.lexicon.base)


def load_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and reload the stop, dictionary and whitelist files, and count lines per term."""
    list_names = (STOP, DICTIONARY, WHITELIST)
    return _round_trip_lexicon(SupportDeskTables(spark, data_dir), *list_names).terms(
        *list_names
    )


def load_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and reload the synonym file, warning about each malformed line."""
    lexicon = _round_trip_lexicon(SupportDeskTables(spark, data_dir), SYNONYM)
    lexicon.report_malformed_lines()
    return lexicon.synonyms()


def merge_lexicons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segmenter's user dictionary terms and the base lexicon tags they override."""
    return SupportDeskTables(spark, data_dir).lexicon.user_dictionary()


def audit_lexicons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word-list lines that are malformed or will not have the intended effect."""
    return SupportDeskTables(spark, data_dir).lexicon.audit()
