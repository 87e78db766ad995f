"""Queries that evaluate the saved classifiers on labelled calls and explain their predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from faultsift.functions.tokens import contains_ngram
from faultsift.operators import evaluation
from faultsift.operators.boosting import inspection
from faultsift.operators.labels import LabelIndex
from faultsift.operators.monitoring import month_start
from faultsift.operators.scoring import predict_from_tokens
from faultsift.plans.experiments import write_accuracies
from faultsift.queries.desk import TFIDF, WORD2VEC, SupportDeskTables


def _score_labelled_calls(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, LabelIndex]:
    """Return the labelled calls scored by the TF-IDF classifier, along with its label index."""
    tables = SupportDeskTables(spark, folder)
    scorer = tables.call_scorer()
    calls = tables.texts("call_transcripts", "text", "label")
    return scorer.transform(calls), scorer.classifier.labels


def _predict_with_both_classifiers(tables: SupportDeskTables) -> DataFrame:
    """Return the labelled calls with one prediction column per classifier, named after its mode."""
    calls = tables.call_tokens("text", "label")
    for mode in (TFIDF, WORD2VEC):
        calls = predict_from_tokens(
            calls, tables.features(mode), tables.classifier(mode), mode
        )
    return calls


def evaluate_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Write an accuracy file for each classifier and return the metrics."""
    tables = SupportDeskTables(spark, folder)
    return write_accuracies(
        _predict_with_both_classifiers(tables), tables.output, TFIDF, WORD2VEC
    )


def compare_saved_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per label, the calls predicted correctly by both, only one or neither classifier."""
    return evaluation.compare_predictions(
        _predict_with_both_classifiers(SupportDeskTables(spark, folder)),
        TFIDF,
        WORD2VEC,
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix of true and predicted fault labels."""
    scored, _ = _score_labelled_calls(spark, folder)
    return evaluation.confusion_matrix(scored)


def class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 for each fault class."""
    return evaluation.class_metrics(*_score_labelled_calls(spark, folder))


def class_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each fault class."""
    return evaluation.class_auc(*_score_labelled_calls(spark, folder))


def accuracy_by_round(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy and log loss of the staged predictions after each boosting round."""
    tables = SupportDeskTables(spark, folder)
    scorer = tables.call_scorer()
    calls = scorer.with_features(tables.texts("call_transcripts", "text", "label"))
    staged_margins = scorer.classifier.margins_by_round(calls)
    return evaluation.accuracy_by_round(staged_margins, scorer.classifier.labels)


def confidence_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Report calibration per confidence band and the share of calls that could be auto-accepted."""
    scored, _ = _score_labelled_calls(spark, folder)
    return evaluation.confidence_bands(scored)


def accuracy_by_product_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy by product and month."""
    scored, _ = _score_labelled_calls(spark, folder)
    return evaluation.accuracy_by(
        scored, "product", month_start("called_at").alias("month")
    )


def confident_mistakes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 highest-confidence misclassified calls per label, for manual review."""
    scored, _ = _score_labelled_calls(spark, folder)
    errors = evaluation.top_confident_errors(scored, "call_id")
    return errors.select(
        "label", "rank", "call_id", "text", "predicted_label", "confidence"
    )


def predict_top_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the top three fault labels for each call with the Word2Vec classifier."""
    tables = SupportDeskTables(spark, folder)
    ranked = tables.call_scorer(WORD2VEC).top_labels(tables.texts("call_transcripts"))
    return ranked.select(
        "call_id", "rank", "class_index", "predicted_label", "probability"
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the n-grams that each class's trees split on, with split and node visit counts."""
    tables = SupportDeskTables(spark, folder)
    scorer = tables.call_scorer()
    calls = scorer.with_features(tables.texts("call_transcripts", "text"))
    importances = scorer.features.with_term(
        inspection.feature_importance(scorer.classifier, calls)
    )
    return importances.select(
        "label", "feature_index", "term", "n_splits", "n_visits", "n_above"
    )


def explain_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three n-grams whose presence or absence contributes most to each prediction."""
    tables = SupportDeskTables(spark, folder)
    scorer = tables.call_scorer()
    calls = scorer.with_features(tables.texts("call_transcripts", "text"))
    contributions = scorer.features.with_term(
        inspection.top_contributions(scorer.classifier, calls)
    )
    present = contains_ngram(col("tokens"), col("term")).alias("present")
    return contributions.select(
        "call_id", "rank", "predicted_label", "term", present, "contribution"
    )
