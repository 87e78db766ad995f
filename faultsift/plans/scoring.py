"""Batch scoring job: apply a saved feature model and classifier to a table and write predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from faultsift.operators.boosting import TreeClassifier
from faultsift.operators.features import load_feature_model
from faultsift.operators.lexicon import WordListFiles
from faultsift.operators.partitioning import spread
from faultsift.operators.preprocessing import Preprocessor, create_tokenizer
from faultsift.operators.scoring import Scorer
from faultsift.plans import lexicons
from faultsift.sources import reports, storage, tables


def load_scorer(
    spark: SparkSession,
    feature_model_path: str,
    classifier_path: str,
    word_lists: WordListFiles | None = None,
) -> Scorer:
    """Load a saved feature model and classifier. Word lists default to those used in training."""
    return Scorer(
        create_tokenizer(lexicons.lexicon_for(spark, word_lists, classifier_path)),
        load_feature_model(spark, feature_model_path),
        TreeClassifier.load(spark, classifier_path),
    )


def score_table(
    spark: SparkSession,
    table: str | DataFrame,
    word_lists: WordListFiles | None,
    feature_model_path: str,
    classifier_path: str,
    output: str,
    *,
    key: Sequence[str] = (),
    text: str = "text",
    with_terms: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Write each row's key, text, predicted_label and probabilities to a new directory.

    Duplicate rows and rows with null text are also scored. `with_terms` adds each text's
    unfiltered `terms`, to show how the lexicon segmented it. Returns the written rows.
    """
    storage.require_absent(spark, output)
    source = tables.read_table(spark, table)
    tables.require_columns(source, *key, text)
    scorer = load_scorer(spark, feature_model_path, classifier_path, word_lists)
    uses_segmenter = isinstance(scorer.tokenizer, Preprocessor)
    if with_terms and not uses_segmenter:
        raise ValueError("Terms come from word lists, and these models have none")
    lexicons.warn_of_lost_words(
        source, text, scorer.tokenizer.lexicon if uses_segmenter else None
    )
    scored = scorer.transform(spread(source.select(*key, text)), text)
    predictions = scored.select(*key, text, "predicted_label", "probabilities")
    if with_terms:
        predictions = scorer.tokenizer.with_spellings(predictions, text)
    return reports.write_predictions(predictions, output, single_file)
