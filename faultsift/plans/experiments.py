"""Experiments for hyperparameter tuning and model selection.

Training functions take rows with `tokens` and a non-null `label`, and a `key` for random sampling.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from faultsift.functions import draws
from faultsift.operators.boosting import BoostingSettings, TrainingSet
from faultsift.operators.boosting.booster import FitMetrics
from faultsift.operators.boosting.tuning import validate
from faultsift.operators.evaluation import count_correct
from faultsift.operators.features import FeatureModel
from faultsift.operators.labels import LabelIndex
from faultsift.operators.partitioning import materialize
from faultsift.operators.scoring import predict_from_tokens
from faultsift.operators.tfidf import fit_tfidf
from faultsift.plans.training import fit_best
from faultsift.session import run_concurrently
from faultsift.sources import reports, storage, tables

FitFeatures = Callable[[DataFrame], FeatureModel]


def cross_validate(
    df: DataFrame,
    key: Column,
    candidates: Sequence[BoostingSettings],
    n_folds: int = 3,
    fit_features: FitFeatures = fit_tfidf,
) -> dict[BoostingSettings, list[FitMetrics]]:
    """Return each candidate's metrics per fold, fitting features and trees on the other folds."""
    row_fold = draws.assign_fold(key, n_folds, candidates[0].seed)
    df = materialize(df)
    label_index = LabelIndex.fit(df)

    def evaluate_fold(fold: int) -> dict[BoostingSettings, FitMetrics]:
        examples = fit_features(df.where(row_fold != fold)).transform(df)
        return validate(
            TrainingSet.build(
                examples, key, label_index, candidates[0], held_out=row_fold == fold
            ),
            candidates,
        )

    fold_metrics = run_concurrently(
        df.sparkSession, evaluate_fold, range(1, n_folds + 1)
    )
    return {
        candidate: [metrics[candidate] for metrics in fold_metrics]
        for candidate in candidates
    }


def compare_features(
    df: DataFrame,
    key: Column,
    featurizers: Mapping[str, FitFeatures],
    settings: BoostingSettings,
    test_fraction: float = 0.2,
) -> DataFrame:
    """Train one classifier per featurizer, using the same train/test split and settings.

    Adds `is_test` and one column of predicted labels named after each featurizer. Predictions are
    null for training rows.
    """
    is_test = draws.is_sampled(key, "test", test_fraction, settings.seed)
    df = materialize(df.withColumn("is_test", is_test))
    label_index = LabelIndex.fit(df)
    train_df = df.where(~col("is_test"))
    test_df = df.where("is_test")

    def train(fit_features: FitFeatures) -> tuple:
        feature_model = fit_features(train_df)
        return feature_model, fit_best(
            feature_model.transform(train_df), key, label_index, settings
        )

    models = run_concurrently(df.sparkSession, train, list(featurizers.values()))
    for name, (feature_model, classifier) in zip(featurizers, models):
        test_df = predict_from_tokens(test_df, feature_model, classifier, name)
    test_df = materialize(test_df.drop("tokens"))
    return test_df.unionByName(train_df.drop("tokens"), allowMissingColumns=True)


def write_accuracies(
    scored: DataFrame, output_dir: str, *prediction_cols: str
) -> DataFrame:
    """Write the accuracy of each prediction column to `<name>.txt` in a new directory.

    Returns (model, n_rows, n_correct, accuracy), with the accuracy read back from the file.
    """
    spark = scored.sparkSession
    with storage.publishing(spark, output_dir) as staging_dir:
        n_rows, correct_counts = count_correct(scored, *prediction_cols)
        for name, n_correct in zip(prediction_cols, correct_counts):
            reports.write_accuracy(
                spark, f"{staging_dir}/{name}.txt", n_correct / n_rows
            )
    results = [
        (
            name,
            n_rows,
            n_correct,
            reports.read_accuracy(spark, f"{output_dir}/{name}.txt"),
        )
        for name, n_correct in zip(prediction_cols, correct_counts)
    ]
    schema = "model string, n_rows bigint, n_correct bigint, accuracy double"
    return tables.from_rows(spark, results, schema)
