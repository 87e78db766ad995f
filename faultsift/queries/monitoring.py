"""Queries that monitor fault trends and data drift in incoming reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultsift.operators import monitoring
from faultsift.operators.lexicon import DICTIONARY, SYNONYM
from faultsift.operators.preprocessing import Preprocessor
from faultsift.queries.desk import TFIDF, WORD2VEC, SupportDeskTables


def fault_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekly distribution of predicted faults for each product."""
    tables = SupportDeskTables(spark, folder)
    return monitoring.fault_trends(
        tables.texts("fault_reports"), tables.report_scorer()
    )


def repeat_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Link each report to the previous report with the same account and predicted fault."""
    tables = SupportDeskTables(spark, folder)
    return monitoring.repeat_faults(
        tables.texts("fault_reports"), tables.report_scorer()
    )


def vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the feature models' monthly vocabulary coverage, to indicate when to retrain."""
    tables = SupportDeskTables(spark, folder)
    models = tables.features(TFIDF), tables.features(WORD2VEC)
    return monitoring.vocabulary_coverage(
        tables.texts("fault_reports"), tables.preprocessor, *models
    )


def lexicon_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how predictions change when the user dictionary and synonyms are removed."""
    tables = SupportDeskTables(spark, folder)
    ablated_preprocessor = Preprocessor(tables.lexicon.without(DICTIONARY, SYNONYM))
    reports = tables.texts("fault_reports")
    return monitoring.lexicon_change_impact(
        reports, tables.report_scorer(), ablated_preprocessor
    )
