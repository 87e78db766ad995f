"""Queries for text cleaning, segmentation and filtering, plus audit reports for these steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from faultsift.functions import cleaning
from faultsift.functions.tokens import split_words
from faultsift.operators import text_audits
from faultsift.operators.lexicon import Lexicon
from faultsift.operators.monitoring import get_latest_revisions
from faultsift.operators.preprocessing import PlainTokenizer, Preprocessor
from faultsift.operators.segmentation import extract_unknown_runs
from faultsift.operators.segmentation_quality import (
    compare_with_whitespace_segmentation,
    compute_word_metrics,
)
from faultsift.operators.statistical_segmentation import learn_lexicon, create_segmenter
from faultsift.plans.lexicons import SEGMENTERS
from faultsift.queries.desk import SupportDeskTables
from faultsift.sources import tables


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each ticket's text and remove times, dates, counts, URLs and addresses."""
    tickets = SupportDeskTables(spark, data_dir).texts("tickets")
    return tickets.select(
        "ticket_id", cleaning.clean_text(col("text")).alias("cleaned")
    )


def cleaning_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much text each cleaning rule removes from the fault reports."""
    return text_audits.cleaning_rule_hits(
        SupportDeskTables(spark, data_dir).texts("fault_reports", "text")
    )


def _select_terms_and_tags(tickets: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    segmented_df = preprocessor.with_terms(tickets)
    return segmented_df.selectExpr(
        "ticket_id", "terms.term AS terms", "terms.tag AS tags"
    )


def segment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each ticket into terms and part-of-speech tags by longest dictionary match."""
    dataset = SupportDeskTables(spark, data_dir)
    return _select_terms_and_tags(dataset.texts("tickets"), dataset.preprocessor)


def segment_text_statistical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's most likely terms and tags, using a model trained on the tickets."""
    dataset = SupportDeskTables(spark, data_dir)
    learned_lexicon = learn_lexicon(dataset.texts("tickets"), dataset.lexicon)
    return _select_terms_and_tags(
        dataset.texts("tickets"), Preprocessor(learned_lexicon)
    )


def evaluate_segmenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each segmenter recovers from each call transcript with spaces removed.

    The statistical segmenter is trained on the tickets. Also writes precision, recall and F1.
    """
    dataset = SupportDeskTables(spark, data_dir)
    learn_lexicon(dataset.texts("tickets"), dataset.lexicon).save(
        f"{dataset.output}/segmenter"
    )
    lexicons = dataset.lexicon, Lexicon.load(spark, f"{dataset.output}/segmenter")
    calls = dataset.texts("call_transcripts", "text")
    dictionary_df, statistical_df = (
        compare_with_whitespace_segmentation(calls, create_segmenter(lexicon)).select(
            "call_id",
            lit(name).alias("segmenter"),
            "terms",
            "n_true",
            "n_found",
            "n_correct",
        )
        for name, lexicon in zip(SEGMENTERS, lexicons)
    )
    comparison_df = tables.write_table(
        dictionary_df.union(statistical_df), f"{dataset.output}/calls"
    )
    tables.write_table(
        compute_word_metrics(comparison_df, "segmenter"), f"{dataset.output}/scores"
    )
    return comparison_df


def discover_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-vocabulary words and names in the latest reports as dictionary rows."""
    dataset = SupportDeskTables(spark, data_dir)
    reports = get_latest_revisions(
        dataset.table("fault_reports").select("report_id", "revision", "text")
    )
    return learn_lexicon(reports, dataset.lexicon).base.where("is_new").drop("is_new")


def segment_without_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document into numbers and words without using a lexicon."""
    documents = SupportDeskTables(spark, data_dir).texts("documents")
    return PlainTokenizer().with_tokens(documents).select("doc_id", "tokens")


def merge_quantifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbers and quantities in the repair notes with their frequencies."""
    dataset = SupportDeskTables(spark, data_dir)
    quantity_counts = text_audits.count_quantities(
        dataset.distinct_notes(), dataset.preprocessor
    )
    return quantity_counts.withColumnRenamed("n_texts", "n_notes")


def recognize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate person names in the tickets so that false positives can be reviewed."""
    dataset = SupportDeskTables(spark, data_dir)
    return text_audits.extract_person_names(
        dataset.texts("tickets", "text"), dataset.preprocessor, "ticket_id"
    )


def preprocess_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket words after cleaning, segmentation, filtering and synonym replacement."""
    dataset = SupportDeskTables(spark, data_dir)
    return dataset.preprocessor.with_words(dataset.texts("tickets")).select(
        "ticket_id", "words"
    )


def attach_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the fault reports with an added `words` column."""
    dataset = SupportDeskTables(spark, data_dir)
    return tables.write_table(
        dataset.preprocessor.with_words(dataset.texts("fault_reports")), dataset.output
    )


def feature_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's final tokens and the number of English stop words removed."""
    dataset = SupportDeskTables(spark, data_dir)
    tokenized_df = dataset.splitter.with_tokens(
        dataset.preprocessor.with_words(dataset.texts("tickets")), "words"
    )
    n_dropped = size(split_words(col("words"))) - size("tokens")
    return tokenized_df.select("ticket_id", "tokens", n_dropped.alias("n_english"))


def token_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped, replaced and retained ticket terms by part of speech."""
    dataset = SupportDeskTables(spark, data_dir)
    counts = text_audits.token_filter_counts(
        dataset.texts("tickets", "text"), dataset.preprocessor
    )
    return counts.withColumnRenamed("n_texts", "n_tickets")


def lexicon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each word-list entry applies in the repair notes, including unused ones."""
    dataset = SupportDeskTables(spark, data_dir)
    usage = text_audits.lexicon_usage(dataset.distinct_notes(), dataset.preprocessor)
    return usage.withColumnRenamed("n_texts", "n_notes")


def dictionary_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary Han sequences in the latest reports, which preprocessing drops."""
    dataset = SupportDeskTables(spark, data_dir)
    unknown_runs = dataset.preprocessor.with_terms(
        dataset.texts("fault_reports")
    ).select(
        "report_id",
        "revision",
        "account_id",
        "received_at",
        extract_unknown_runs(col("terms")).alias("runs"),
    )
    return text_audits.dictionary_candidates(get_latest_revisions(unknown_runs))
