"""Pre-training job: train word vectors on unlabelled text and save them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, lit, zip_with

from faultsift.operators.lexicon import Lexicon, WordListFiles
from faultsift.operators.partitioning import spread
from faultsift.operators.preprocessing import create_tokenizer
from faultsift.operators.skip_gram import SkipGramSettings, fit_word_vectors
from faultsift.operators.word_vectors import WordVectors
from faultsift.plans import lexicons
from faultsift.sources import storage, tables

log = logging.getLogger(__name__)


def _read_texts(spark: SparkSession, table: str | DataFrame, text: str) -> DataFrame:
    source = tables.read_table(spark, table)
    tables.require_columns(source, text)
    return source.select(col(text).alias("text")).dropna()


def _fit_and_save(
    texts: DataFrame, lexicon: Lexicon | None, settings: SkipGramSettings, output: str
) -> WordVectors:
    model = fit_word_vectors(
        create_tokenizer(lexicon).with_tokens(spread(texts)), settings
    )
    lexicons.save_with_lexicon(texts.sparkSession, model, lexicon, output)
    return WordVectors.load(texts.sparkSession, output)


def pretrain_embeddings(
    spark: SparkSession,
    table: str | DataFrame,
    word_lists: WordListFiles | None,
    vector_size: int,
    output: str,
    *,
    text: str = "text",
    segmenter: str = lexicons.DICTIONARY,
    **settings: float,
) -> WordVectors:
    """Train word vectors on a table's texts, save them to a new directory and return the saved copy.

    The directory is a feature model that both `word2vec` training and scoring can load. It also
    stores the lexicon and the settings, which are `SkipGramSettings` fields such as `seed` and
    `partitions`.
    """
    storage.require_absent(spark, output)
    texts = _read_texts(spark, table, text)
    config = SkipGramSettings(vector_size, **settings)
    lexicon = word_lists and word_lists.load(spark)
    lexicon = lexicons.fit_segmenter(texts, "text", lexicon, segmenter)
    return _fit_and_save(texts, lexicon, config, output)


def rebuild_embeddings(
    spark: SparkSession,
    table: str | DataFrame,
    model_path: str,
    output: str,
    *,
    text: str = "text",
) -> tuple[DataFrame, float]:
    """Retrain saved vectors on a table, using only their saved settings and lexicon.

    Returns each term's `occurrences`, `vector` and `rebuilt_vector`, and the maximum absolute
    element-wise difference, which is infinite if a term is missing from either model.
    """
    storage.require_absent(spark, output)
    original = WordVectors.load(spark, model_path)
    if not original.settings:
        raise ValueError(
            f"The vectors at {model_path} were saved without their settings"
        )
    settings = SkipGramSettings(**original.settings)
    lexicon = lexicons.saved_lexicon(spark, model_path)
    retrained = _fit_and_save(
        _read_texts(spark, table, text), lexicon, settings, output
    )

    rebuilt = retrained.vectors.select("term", col("vector").alias("rebuilt_vector"))
    joined = original.vectors.join(rebuilt, "term", "full")
    diffs = zip_with("vector", "rebuilt_vector", lambda x, y: F.abs(x - y))
    max_diff = joined.agg(F.max(coalesce(array_max(diffs), lit(float("inf"))))).first()[
        0
    ]
    log.info("The rebuilt vectors differ from the saved ones by at most %g", max_diff)
    return joined, max_diff
