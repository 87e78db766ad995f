"""Shared helpers for the TF-IDF and word vector feature models."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    IDFModel,
    VectorAssembler,
    Word2VecModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx, posexplode

from faultsift.operators.tfidf import TfidfModel
from faultsift.operators.word_vectors import WordVectors
from faultsift.sources import model_folders, storage

FeatureModel = TfidfModel | WordVectors

_MODELS = {TfidfModel.KIND: TfidfModel, WordVectors.KIND: WordVectors}


def feature_mode(name: str) -> str:
    """Validate a case-insensitive feature mode and return it in lower case."""
    if name.lower() not in _MODELS:
        raise ValueError(
            f"The feature mode must be {' or '.join(_MODELS)}, not {name!r}"
        )
    return name.lower()


def from_mllib_pipeline(spark: SparkSession, pipeline: PipelineModel) -> FeatureModel:
    """Convert a fitted MLlib pipeline to a feature model without refitting.

    The pipeline must end in `Word2Vec`, or in one or more assembled `CountVectorizer` + `IDF` blocks.
    Its tokenization and stop word stages are ignored; the caller's tokenizer replaces them.
    """
    last_stage = pipeline.stages[-1]
    if isinstance(last_stage, Word2VecModel):
        return WordVectors.from_stock_model(last_stage)
    stages_by_output = {stage.getOutputCol(): stage for stage in pipeline.stages}
    feature_cols = (
        last_stage.getInputCols()
        if isinstance(last_stage, VectorAssembler)
        else [last_stage.getOutputCol()]
    )
    terms, weights = [], []
    for feature_col in feature_cols:
        idf = stages_by_output.get(feature_col)
        vectorizer = (
            stages_by_output.get(idf.getInputCol())
            if isinstance(idf, IDFModel)
            else None
        )
        if not isinstance(vectorizer, CountVectorizerModel) or vectorizer.getBinary():
            raise ValueError(
                f"Column {feature_col} of the pipeline is not term counts times IDF"
            )
        terms += vectorizer.vocabulary
        weights += idf.idf.toArray().tolist()
    ngram_lengths = [term.count(" ") + 1 for term in terms]
    table = pa.table(
        {
            "feature_index": range(len(terms)),
            "n": ngram_lengths,
            "term": terms,
            "idf": weights,
        }
    )
    return TfidfModel(spark.createDataFrame(table), len(terms), max(ngram_lengths))


def load_feature_model(spark: SparkSession, path: str) -> FeatureModel:
    """Load a saved TF-IDF or word vector model, or convert a compatible saved MLlib pipeline."""
    if storage.exists(spark, f"{path}/stages"):
        return from_mllib_pipeline(spark, PipelineModel.load(path))
    kind = model_folders.read_model_kind(spark, path)
    if kind not in _MODELS:
        raise ValueError(f"{path} holds a {kind} model, not a feature model")
    return _MODELS[kind].load(spark, path)


def estimate_quantiles(
    df: DataFrame, bins: int = 16, rank_error: float = 0.001
) -> DataFrame:
    """Estimate equal-frequency bin boundaries for each dense feature, as (feature, cut, value) rows."""
    probabilities = [cut / bins for cut in range(1, bins)]
    return (
        df.select(posexplode(vector_to_array("features")).alias("feature", "value"))
        .groupBy("feature")
        .agg(
            percentile_approx("value", probabilities, round(1 / rank_error)).alias(
                "values"
            )
        )
        .select("feature", posexplode("values").alias("cut", "value"))
        .withColumn("cut", col("cut") + 1)
    )
