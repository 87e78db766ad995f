"""Queries for n-grams, TF-IDF, word embeddings and feature selection statistics."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from faultsift.functions.tokens import ngrams
from faultsift.operators import neighbours, ngram_counts, term_ranking
from faultsift.operators.features import estimate_quantiles
from faultsift.operators.partitioning import materialize
from faultsift.operators.tfidf import TfidfModel, fit_tfidf
from faultsift.queries.desk import WORD2VEC, SupportDeskTables

# Set well above the required recall of 0.9, because recall is only estimated from a trial run.
_NEIGHBOUR_RECALL = 0.95


def ngram_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tokens, bigrams and trigrams of each call."""
    tokens = col("tokens")
    calls = SupportDeskTables(spark, folder).call_tokens("text")
    return calls.select(
        "call_id",
        tokens,
        ngrams(tokens, 2).alias("bigrams"),
        ngrams(tokens, 3).alias("trigrams"),
    )


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Build a vocabulary of the calls' most frequent 1-, 2- and 3-grams, indexed per length."""
    model = fit_tfidf(SupportDeskTables(spark, folder).call_tokens("text"))
    return model.terms.select("n", "term", "occurrences", "term_index")


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each vocabulary term in each call."""
    calls = materialize(
        SupportDeskTables(spark, folder).call_tokens("text").select("call_id", "tokens")
    )
    model = fit_tfidf(calls).unweighted()
    counts = model.to_rows(model.transform(calls).select("call_id", "features"))
    occurrences = col("value").cast("int").alias("occurrences")
    return counts.select("call_id", "n", "term_index", "term", occurrences)


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vocabulary term's document frequency and IDF. Rare terms get an IDF of 0."""
    model = fit_tfidf(SupportDeskTables(spark, folder).call_tokens("text"))
    return model.terms.select("n", "term", "doc_freq", "idf")


def tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-zero entries of each call's TF-IDF vector."""
    calls = materialize(
        SupportDeskTables(spark, folder).call_tokens("text").select("call_id", "tokens")
    )
    model = fit_tfidf(calls)
    vectors = model.transform(calls).select("call_id", "features")
    return model.to_rows(vectors).select("call_id", "feature_index", "term", "value")


def tfidf_fit_save_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Fit TF-IDF on the tickets, save and reload the model, and transform each report revision."""
    tables = SupportDeskTables(spark, folder)
    fit_tfidf(tables.ticket_tokens("text")).save(tables.output)
    model = TfidfModel.load(spark, tables.output)
    key_cols = ["report_id", "revision"]
    revisions = (
        tables.table("fault_reports").select(*key_cols, "text").dropna().distinct()
    )
    vectors = model.transform(tables.preprocessor.with_tokens(revisions)).select(
        *key_cols, "features"
    )
    return model.to_rows(vectors).select(*key_cols, "feature_index", "term", "value")


def embed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Embed each call as the mean of its word vectors."""
    tables = SupportDeskTables(spark, folder)
    model = tables.features(WORD2VEC)
    return model.transform(model.with_known_count(tables.call_tokens())).select(
        "call_id",
        size("tokens").alias("n_tokens"),
        "n_known",
        vector_to_array("features").alias("vector"),
    )


def top_terms_per_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 n-grams by mean TF-IDF for each fault class."""
    return term_ranking.top_terms_per_label(
        SupportDeskTables(spark, folder).call_tokens("text", "label")
    )


def select_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Select the calls' top 1000 n-grams by chi-square association with the label."""
    return term_ranking.select_terms(
        SupportDeskTables(spark, folder).call_tokens("text", "label")
    )


def stop_word_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute document frequency and label skew of ticket tokens to find stop word candidates."""
    return term_ranking.stop_word_candidates(
        SupportDeskTables(spark, folder).ticket_tokens("text", "label")
    )


def approx_distinct_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the calls' distinct n-gram count, to check it against the vocabulary size limit."""
    return ngram_counts.estimate_distinct_ngrams(
        SupportDeskTables(spark, folder).call_tokens("text")
    )


def approx_frequent_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Return n-grams with a frequency of at least 0.1% in the calls, with approximate counts."""
    return ngram_counts.estimate_frequent_ngrams(
        SupportDeskTables(spark, folder).call_tokens("text")
    )


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles that split each Word2Vec call feature into 16 equal-frequency bins."""
    tables = SupportDeskTables(spark, folder)
    return estimate_quantiles(
        tables.features(WORD2VEC).transform(tables.call_tokens("text"))
    )


def nearest_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return each word's ten nearest neighbours as synonym candidates."""
    return neighbours.nearest_words(
        SupportDeskTables(spark, folder).table("word_vectors")
    )


def approx_nearest_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return each word's ten approximate nearest neighbours, trading recall for fewer comparisons."""
    vectors = SupportDeskTables(spark, folder).table("word_vectors")
    return neighbours.nearest_words(vectors, recall=_NEIGHBOUR_RECALL)
