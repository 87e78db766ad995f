"""Queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    crc32,
    isnull,
    length,
    lit,
    sha1,
)

from faultsift.llm.boilerplate import remove_boilerplate
from faultsift.llm.compression_classifier import fit_compression_classifier
from faultsift.llm.curriculum import plan_mix
from faultsift.llm.curve_search import nearest_neighbours
from faultsift.llm.frames import look_up
from faultsift.llm.jaccard_join import JaccardJoin
from faultsift.llm.labelled import sample_labelled_documents
from faultsift.llm.language_models import fit_matched_models
from faultsift.llm.piece_sampling import PieceSampler
from faultsift.llm.quality_rules import fit_likelihood_ratio, evaluate_quality
from faultsift.llm.toxicity import fit_toxicity
from faultsift.llm.warc import PAGE_ID_HEADER, read_warc, write_warc
from faultsift.operators.partitioning import materialize, add_row_number_and_lag, spread
from faultsift.sources import storage

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}
PIECE_MODEL = "piece_bpe_32k.model"

_SOURCES_PER_TASK = 1_000_000


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def load_piece_sampler(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> PieceSampler:
    """Load the production tokenizer from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {PIECE_MODEL}")
    return PieceSampler(spark, f"{model_dir}/{PIECE_MODEL}")


def build_rotating_schedule(documents: DataFrame) -> DataFrame:
    """Assign mean weights 1, 2, 3, 1, ... to the sources, ordered by name with nulls last.

    Over the course of training, sources with mean weight 1 decay from 1.5 to 0.5 times their mean,
    and those with mean weight 3 ramp up from 0.5 to 1.5 times theirs.
    """
    sources = materialize(
        documents.select("source", isnull("source").alias("last")).distinct()
    )
    n_partitions = sources.count() // _SOURCES_PER_TASK + 1
    numbered = add_row_number_and_lag(sources, [], ["last", "source"], n_partitions)
    mean_weight = (col("place") - 1) % 3 + 1
    delta = mean_weight * (mean_weight - 2) / 2
    weights = array(mean_weight - delta, mean_weight + delta)
    return materialize(numbered.select("source", weights.alias("weights")))


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _filter_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that are labelled good."""
    good_ids = materialize(labels.where(col("quality") == 1).select("doc_id"))
    return look_up(documents, good_ids, "doc_id", "semi")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    return nearest_neighbours(
        load(spark, data_dir, "embeddings"), col("vec_id") % 100 == 0
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, filter flags and log ratio against those labelled good."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    ratio = fit_likelihood_ratio(
        _filter_good_documents(documents, load(spark, data_dir, "labels")), documents
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(documents, ratio)
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "log_ratio"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, holding out a third of the labels."""
    documents = load(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    sample = sample_labelled_documents(
        documents, load(spark, data_dir, "labels").where(~held_out), "quality"
    )
    scored = fit_compression_classifier(sample).transform(spread(documents))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "advantage"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity and toxic sentences, holding out a fifth of the labels."""
    documents = load(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    sample = sample_labelled_documents(
        documents, load(spark, data_dir, "labels").where(~held_out), "toxic"
    )
    scored = fit_toxicity(sample).transform(spread(documents))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "offending"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words used from each document, and their positions, in a corpus-sized curriculum."""
    documents = load(spark, data_dir, "documents")
    usage = plan_mix(documents, build_rotating_schedule(documents)).usage()
    columns = ["size", "source_size", "target", "taken", "source", "positions"]
    return usage.select(col("id").alias("doc_id"), *columns)


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's loss under models of the good documents and of the full corpus."""
    documents = spread(load(spark, data_dir, "documents"))
    target = _filter_good_documents(documents, load(spark, data_dir, "labels"))
    return fit_matched_models(target, documents).score(documents)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents with 4-word shingle Jaccard similarity >= 0.85."""
    documents = spread(load(spark, data_dir, "documents"))
    return JaccardJoin(documents, width=4, threshold=0.85).components()


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled piece ids, their count, and whether they round-trip."""
    sampler = load_piece_sampler(spark)
    text = col("text")
    ids = col("piece_ids")
    documents = spread(load(spark, data_dir, "documents"))
    return documents.withColumn(
        "piece_ids", sampler.encode(text, col("doc_id"))
    ).select(
        "doc_id",
        "piece_ids",
        coalesce(array_size(ids), lit(0)).cast("long").alias("n_pieces"),
        sampler.decode(ids).eqNullSafe(text).alias("is_lossless"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and resolve each revisit to its response record."""
    archive_dir = storage.new_scratch_path(spark, "archives")
    write_warc(spread(load(spark, data_dir, "pages")), archive_dir)
    records = materialize(
        read_warc(spark, archive_dir, split_bytes=4 << 20).select(
            col("headers")[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            "record_type",
            coalesce("refers_to", "record_id").alias("response"),
        )
    )
    is_revisit = col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    revisits = records.where(is_revisit).select("page_id", "record_type", "response")
    referenced_responses = responses.join(
        revisits.select("response").distinct(), "response"
    )
    originals = materialize(
        referenced_responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved_revisits = look_up(
        revisits,
        originals,
        "response",
        "left",
        spread_by="page_id",
        size=4 * originals.count(),
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines that appear in four or more sources from each document's text."""
    cleaned = remove_boilerplate(load(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines_removed")
