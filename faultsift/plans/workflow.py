"""Resumable pipeline that runs pre-training, training and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from faultsift.operators.boosting import BoostingSettings
from faultsift.operators.boosting.settings import DEFAULT_PARAM_GRID
from faultsift.operators.lexicon import WordListFiles
from faultsift.operators.skip_gram import SkipGramSettings
from faultsift.plans.lexicons import DICTIONARY
from faultsift.plans.pretraining import pretrain_embeddings
from faultsift.plans.scoring import score_table
from faultsift.plans.training import TrainingPaths, train_classifier
from faultsift.sources import storage


def pretrain_train_and_score(
    spark: SparkSession,
    unlabelled: str | DataFrame,
    labelled: str | DataFrame,
    to_score: str | DataFrame,
    word_lists: WordListFiles | None,
    base_dir: str,
    *,
    vector_size: int = SkipGramSettings.size,
    partitions: int = SkipGramSettings.partitions,
    segmenter: str = DICTIONARY,
    candidates: Sequence[BoostingSettings] = DEFAULT_PARAM_GRID,
    labelled_key: Sequence[str] = (),
    scored_key: Sequence[str] = (),
) -> DataFrame:
    """Run the three jobs, writing to `vectors`, `training` and `predictions` under `base_dir`.

    Jobs share state only through their output directories, which are published on completion. A
    rerun therefore skips completed jobs and runs the rest. Returns the predictions.
    """
    vectors_dir, training_dir, output_dir = (
        f"{base_dir}/{n}" for n in ("vectors", "training", "predictions")
    )
    if not storage.exists(spark, vectors_dir):
        options = {"segmenter": segmenter, "partitions": partitions}
        pretrain_embeddings(
            spark, unlabelled, word_lists, vector_size, vectors_dir, **options
        )
    if not storage.exists(spark, training_dir):
        with storage.publishing(spark, training_dir) as staging_dir:
            train_classifier(
                spark,
                labelled,
                word_lists,
                "word2vec",
                TrainingPaths.under(staging_dir, feature_model=vectors_dir),
                key=labelled_key,
                candidates=candidates,
            )
    if not storage.exists(spark, output_dir):
        classifier_path = TrainingPaths.under(training_dir).classifier
        score_table(
            spark,
            to_score,
            word_lists,
            vectors_dir,
            classifier_path,
            output_dir,
            key=scored_key,
        )
    return spark.read.parquet(output_dir)
